"""Tables of a relational database, read over Spark's JDBC source.

Reading in parallel needs a numeric, date or timestamp column whose range is
split into ``num_partitions`` queries; without one Spark reads through a
single connection.  Filters and column selections on the result are pushed
into the database's query by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                        partition_column: str | None = None, lower_bound=None, upper_bound=None,
                        num_partitions: int | None = None) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias) from ``url``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    return reader.load()
