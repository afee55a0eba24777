"""Writers: report tables, dated CSV archives, one-row JSON records."""

from ledgerline.sinks.tables import ReportTables, write_counted

__all__ = ["ReportTables", "write_counted"]
