"""JDBC reader arguments (no database is contacted)."""

from __future__ import annotations

import pytest

from ledgerline.sources.database import read_database_table


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError, match="lower_bound"):
        read_database_table(spark, "jdbc:none://nowhere", "sales_detail", partition_column="id")
