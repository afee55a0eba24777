"""The command line runs jobs on the active session."""

from __future__ import annotations

import os

from ledgerline.__main__ import main
from ledgerline.sinks.tables import ReportTables


def test_report_and_etl_commands(spark, sf_small, scratch, database, capsys):
    assert main(["report", "sales_kpis", sf_small, "--rows", "5"]) == 0
    assert "total_revenue" in capsys.readouterr().out
    assert main(["etl", sf_small, "--database", database, "--no-archive"]) == 0
    assert "SUCCESS" in capsys.readouterr().out
    tables = ReportTables(spark, database)
    assert tables.read("daily_sales").count() > 0
    assert not tables.exists("marketplace_archive")
    assert main(["report", "sales_kpis", "no-such-folder", "--database", database]) == 0
    assert main(["incremental", sf_small, "--state", os.path.join(scratch, "state"), "--database", database]) == 0
