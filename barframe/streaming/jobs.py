"""Streaming jobs over a folder of tables, as ``(spark, base_dir) -> DataFrame``.

The landed long quotes (``quote_feed.parquet`` in ``base_dir``) are read as a
file stream and processed until no input is left; the returned DataFrame scans
the table the stream keeps current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe.plans.defaults import LOAD_RUN_TS
from barframe.session import run_folder
from barframe.sources import read_table
from barframe.sources.store import is_folder
from barframe.sources.tables import table_path
from barframe.streaming.ingest import (
    StreamPaths,
    ingest_stream,
    quality_stream,
    streamed_indicators,
    streamed_prices,
    streamed_quality,
)


def feed_files(spark: SparkSession, base: str) -> tuple[str, str]:
    """Folder and name pattern of the landed quotes: a folder of part files, or one file among other tables."""
    path = table_path(base, "quote_feed")
    return (path, "*.parquet") if is_folder(spark, path) else (base, "quote_feed.parquet")


def stream_ingest_quotes(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, root: str | None = None) -> DataFrame:
    """Continuous load of landed long quotes into the price table; returns the table."""
    paths = StreamPaths(root or run_folder(spark, "stream-ingest"))
    landing, pattern = feed_files(spark, base)
    ingest_stream(spark, landing, read_table(spark, base, "stock_prices"), paths, run_ts, pattern)
    return streamed_prices(spark, paths)


def stream_batch_quality(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Streaming per-batch quality counts of landed long quotes."""
    paths = StreamPaths(root or run_folder(spark, "stream-quality"))
    landing, pattern = feed_files(spark, base)
    quality_stream(spark, landing, paths, pattern)
    return streamed_quality(spark, paths)


def stream_indicators(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, root: str | None = None) -> DataFrame:
    """Continuous load with the indicator table refreshed for the tickers each micro-batch touches."""
    paths = StreamPaths(root or run_folder(spark, "stream-indicators"))
    landing, pattern = feed_files(spark, base)
    ingest_stream(spark, landing, read_table(spark, base, "stock_prices"), paths, run_ts, pattern, with_indicators=True)
    return streamed_indicators(spark, paths)
