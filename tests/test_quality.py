"""File checks and rejected-line lists against reference SQL, plus their counting laws."""

from __future__ import annotations

import pytest

from ledgerline.plans import frames
from ledgerline.plans import quality as Q
from tests.support import assert_matches_sql

CASES = [
    (Q.stage_row_counts, Q.STAGE_ROW_COUNTS_SQL),
    (Q.validate_report_batches, Q.VALIDATE_REPORT_BATCHES_SQL),
    (Q.late_lines_by_batch, Q.LATE_LINES_BY_BATCH_SQL),
    (Q.repeated_report_lines, Q.REPEATED_REPORT_LINES_SQL),
    (Q.quarantine_marketplace_lines, Q.QUARANTINE_MARKETPLACE_LINES_SQL),
    (Q.quarantine_international_lines, Q.QUARANTINE_INTERNATIONAL_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_check_matches_reference_sql(spark, request, which, job, sql):
    sf_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, sf_dir), sql, sf_dir)


def test_quarantine_laws(spark, sf_odd):
    market = spark.read.parquet(f"{sf_odd}/market_report.parquet").count()
    intl = spark.read.parquet(f"{sf_odd}/intl_report.parquet").count()
    q_market = Q.quarantine_marketplace_lines(spark, sf_odd)
    dropped = q_market.where("reason = 'status_not_kept'").count()
    assert dropped + frames.cleaned_marketplace(spark, sf_odd).count() == market
    q_intl = Q.quarantine_international_lines(spark, sf_odd).count()
    assert q_intl + frames.international_sales_rows(spark, sf_odd).count() == intl


def test_stage_counts_never_rise(spark, sf_odd):
    counts = {(r.channel, r.stage): r.row_count for r in Q.stage_row_counts(spark, sf_odd).collect()}
    m = [counts[("marketplace", s)] for s in ("read", "shipped", "dated")]
    i = [counts[("international", s)] for s in ("read", "parsed", "numeric", "dated", "unique")]
    assert m == sorted(m, reverse=True) and i == sorted(i, reverse=True)


def test_quarantined_lines_are_in_their_own_tables(spark, sf_odd, database):
    from ledgerline.sinks.tables import ReportTables

    for job in (Q.quarantine_marketplace_lines, Q.quarantine_international_lines):
        rows = job(spark, sf_odd, database=database).count()
        assert rows > 0 and ReportTables(spark, database).read(job.__name__).count() == rows
