"""Report tables as managed tables of one database in the session's catalog.

Any tool of the cluster reads them by name, every row once.  Spark owns their folders, so replacing a table
needs no path.  New rows are written to a table of their own first, which then takes the old one's name: a
write cut short leaves the old table as it was, and a table may be computed from itself.
The row count of a write comes from an ``Observation`` on that same write, so counting costs no second
pass over the data.

A catalog that outlives the session (a Hive metastore, say) keeps the tables for later sessions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import REPORT_TABLE_SCHEMAS
from ledgerline.workspace import new_job_dir

# Up to so many rows the number of a table's partitions, not its size, decides how long writing them takes.
SMALL_TABLE_ROWS = 1_000_000


def write_counted(df: DataFrame, writer_fn) -> int:
    """Run ``writer_fn(observed_df.write)`` and return the number of rows written."""
    observed, rows = observed_rows(df)
    writer_fn(observed.write)
    return rows()


def observed_rows(df: DataFrame):
    """``df``, and a function that gives the number of its rows once they have been written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), lambda: int(obs.get.get("rows", 0))


def by_value(df: DataFrame, column: str, rows: int) -> DataFrame:
    """``df``, which has ``rows`` rows, dealt so that each value of ``column`` gets one file, or a few where it has many rows.

    Spark would put all of a small table into one task, which then writes the file of every value on its own.
    """
    if rows > SMALL_TABLE_ROWS:
        return df.hint("rebalance", column)
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, column)


def new_database(spark: SparkSession, job: str) -> str:
    """A new database for one run of ``job``, stored in the session's shared folder."""
    folder = new_job_dir(spark, job)
    name = folder.rsplit("/", 1)[-1].replace("-", "_")
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


class ReportTables:
    """The report tables of one database, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def declare(self, schemas=None) -> list[str]:
        """Create each table that does not exist yet as an empty table; return those created.

        Idempotent: existing tables and their rows are left alone.
        """
        created = []
        for name, schema in (schemas or REPORT_TABLE_SCHEMAS).items():
            if not self.exists(name):
                self.replace(name, self.spark.createDataFrame([], schema))
                created.append(name)
        return created

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise FileNotFoundError(f"there is no table {self.full_name(name)}")
        rows = self.spark.table(self.full_name(name))
        # Spark puts a partition column last; report tables keep the order of their schema.
        return rows.select(*REPORT_TABLE_SCHEMAS[name].fieldNames()) if name in REPORT_TABLE_SCHEMAS else rows

    def location(self, name: str) -> str:
        """The folder in which Spark keeps the table's files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name(name)}")
        return rows.where("col_name = 'Location'").first()["data_type"]

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.full_name(name)) if c.isPartition]

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Replace table ``name`` with the rows of ``df``; return the rows written.

        With ``partition_by`` each value of that column gets a partition with one file, or a few where it has many rows.
        """
        staged, table = self.full_name(f"{name}_{uuid.uuid4().hex[:12]}"), self.full_name(name)
        rows = write_counted(df, lambda w: w.format("parquet").saveAsTable(staged))
        if partition_by:
            # Some catalogs lose sight of partitions when their table is renamed, so these are written anew.
            (by_value(self.spark.table(staged), partition_by, rows).write.format("parquet").mode("overwrite")
             .partitionBy(partition_by).option("partitionOverwriteMode", "dynamic").saveAsTable(table))
            self.spark.sql(f"DROP TABLE {staged}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
        return rows

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> set[str]:
        """Replace the partitions that ``df`` has rows for; return their values.  No other file of the table changes.

        The rows are staged first, so ``df`` may read the table.
        """
        staged, table = self.full_name(f"{name}_{uuid.uuid4().hex[:12]}"), self.full_name(name)
        count = write_counted(df.select(*self.spark.table(table).columns), lambda w: w.format("parquet").saveAsTable(staged))
        rows = self.spark.table(staged)
        values = {r[0] for r in rows.select(F.col(column).cast("string")).distinct().collect()}
        by_value(rows, column, count).write.insertInto(table, overwrite=True)
        self.spark.sql(f"DROP TABLE {staged}")
        return values

    def drop_partitions(self, name: str, column: str, values) -> None:
        if values:
            gone = ", ".join(f"PARTITION ({column} = '{value}')" for value in sorted(values))
            self.spark.sql(f"ALTER TABLE {self.full_name(name)} DROP IF EXISTS {gone}")

    def note(self, name: str, key: str, value: str) -> None:
        """Keep a short text with the table, until the table is replaced."""
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def noted(self, name: str, key: str) -> str | None:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}").collect()
        return dict(map(tuple, properties)).get(key)
