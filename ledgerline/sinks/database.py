"""Report tables written to a relational database over Spark's JDBC sink."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sinks.tables import write_counted


def replace_database_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                           truncate: bool = True) -> int:
    """Replace ``table`` at ``url`` with ``df``'s rows; return the rows written.

    With ``truncate`` the existing table (and its keys and grants) is emptied
    rather than dropped and recreated.  Each task writes its partition over its
    own connection.
    """
    def write(w):
        w = w.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table) \
            .option("truncate", str(truncate).lower())
        for key, value in (properties or {}).items():
            w = w.option(key, value)
        w.save()
    return write_counted(df, write)
