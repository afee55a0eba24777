"""Command line: run the ETL, the incremental upkeep, model training or a report.

    python -m ledgerline etl SOURCE_DIR --database NAME [--no-archive]
    python -m ledgerline incremental SOURCE_DIR --state DIR --database NAME
    python -m ledgerline train SOURCE_DIR [--model-root DIR] [--trees N] [--database NAME]
    python -m ledgerline report NAME SOURCE_DIR [--rows N] [--database NAME]

Reports and training read the tables loaded in --database, if it is given, instead of the raw reports.
The session's catalog must outlive the session for that (spark.sql.catalogImplementation=hive).

With spark-submit, the cluster settings (master, memory, spark.checkpoint.dir)
come from the submit command; run directly, a local session is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerline.models.training import BoostedParams
from ledgerline.plans import etl, incremental, quality, reports


def _report_jobs() -> dict:
    jobs = {n: getattr(reports, n) for n in (
        "sales_kpis", "category_stats", "top_categories", "size_distribution", "size_share",
        "customer_daily_sales", "top_customers", "daily_category_size", "sku_performance",
        "daily_timeline", "distinct_categories", "default_categories", "recent_customer_sales",
        "default_category_timeline", "formatted_kpis", "formatted_sku_performance",
        "channel_daily_revenue", "distinct_orders_by_day", "order_status_mix")}
    jobs.update({n: getattr(quality, n) for n in (
        "stage_row_counts", "validate_report_batches", "late_lines_by_batch", "repeated_report_lines")})
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_etl = sub.add_parser("etl", help="load the three report tables and archive the cleaned reports")
    p_etl.add_argument("source_dir")
    p_etl.add_argument("--database", required=True)
    p_etl.add_argument("--no-archive", action="store_true")
    p_inc = sub.add_parser("incremental", help="apply newly delivered report files to the tables")
    p_inc.add_argument("source_dir")
    p_inc.add_argument("--state", required=True)
    p_inc.add_argument("--database", required=True)
    p_train = sub.add_parser("train", help="train and save the boosted revenue model")
    p_train.add_argument("source_dir")
    p_train.add_argument("--model-root")
    p_train.add_argument("--trees", type=int, default=BoostedParams.trees)
    p_rep = sub.add_parser("report", help="print one report")
    p_rep.add_argument("name", choices=sorted(_report_jobs()))
    p_rep.add_argument("source_dir")
    p_rep.add_argument("--rows", type=int, default=50)
    for p in (p_train, p_rep):
        p.add_argument("--database")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    if args.command == "etl":
        etl.run_etl(spark, args.source_dir, database=args.database,
                    run_time=dt.datetime.now(), archive=not args.no_archive).show(truncate=False)
    elif args.command == "incremental":
        incremental.apply_daily_sales(spark, args.source_dir, args.state, args.database)
        incremental.apply_sales_detail(spark, args.source_dir, args.state)
        incremental.apply_international_sales(spark, args.source_dir, args.state)
        print(f"applied all delivered files to {args.state}")
    elif args.command == "train":
        from ledgerline.plans.models import train_boosted_revenue_model

        train_boosted_revenue_model(spark, args.source_dir, model_root=args.model_root,
                                    params=BoostedParams(trees=args.trees), database=args.database).show(truncate=False)
    else:
        job = _report_jobs()[args.name]
        loaded = {"database": args.database} if args.database else {}
        if loaded and "database" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} reads the raw reports: leave out --database")
        job(spark, args.source_dir, **loaded).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
