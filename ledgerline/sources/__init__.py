"""Readers for the landed report tables and raw report CSV files."""

from ledgerline.sources.report_tables import (
    MissingInputError,
    read_intl_report,
    read_market_report,
    read_report_batches,
    read_table,
    scan_international_report,
    scan_marketplace_report,
)

__all__ = [
    "MissingInputError", "read_intl_report", "read_market_report", "read_report_batches",
    "read_table", "scan_international_report", "scan_marketplace_report",
]
