"""Stored tables in a folder: ``<base>/<name>.parquet``, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barframe.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a named table with its declared schema.

    Filters and projections applied afterwards reach the Parquet scan, so a
    two-column query reads two columns.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_wide(spark: SparkSession, base: str, name: str = "quote_wide") -> DataFrame:
    """Scan a wide quote table; files differ in their tickers' columns, so the footers of all are merged."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(base, name))
