"""Continuous loads of landed long quotes into the price, indicator and quality tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from barframe.operators import clean, deliveries
from barframe.operators import indicators as ind
from barframe.operators.joins import bounded_broadcast
from barframe.operators.merge import latest_per_key, upsert_newer
from barframe.schemas import INDICATORS, PRICE_KEY, PRICE_VALUE_COLUMNS, QUOTE_FEED, STOCK_PRICES
from barframe.sources.store import (
    MONTH_COL,
    exists,
    finish_overwrites,
    in_months,
    is_ready,
    mark_ready,
    month_list,
    overwrite_parts,
    remove_own,
    replace_table,
    stage,
)

LINEAGE = ["src_fetched_at", "src_batch_id"]
EPOCH_COL = "epoch"
BUCKET_COL = "bucket"
# Ticker buckets of the indicator table: a micro-batch rewrites only the buckets of its tickers.
INDICATOR_BUCKETS = 64

STREAM_PRICES = StructType(
    list(STOCK_PRICES.fields)
    + [
        StructField("src_fetched_at", TimestampNTZType(), True),
        StructField("src_batch_id", LongType(), True),
        StructField(MONTH_COL, DateType(), True),
    ]
)
BATCH_INDEX = StructType([StructField("batch_id", LongType(), True), StructField(EPOCH_COL, LongType(), True)])


@dataclass
class StreamPaths:
    """Folders of one continuous load: its tables, the kept raw lines and the stream progress."""

    root: str

    @property
    def prices(self) -> str:
        return f"{self.root}/stock_prices"

    @property
    def indicators(self) -> str:
        return f"{self.root}/stock_analytics"

    @property
    def quality(self) -> str:
        return f"{self.root}/batch_quality"

    @property
    def bronze(self) -> str:
        return f"{self.root}/landed_lines"

    @property
    def batch_index(self) -> str:
        return f"{self.root}/batch_index"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def landed_stream(
    spark: SparkSession,
    landing: str,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Landed long quote files in ``landing`` matching ``pattern``, as a stream with the feed schema.

    ``fmt`` is ``parquet``, ``csv`` (with a header) or ``json`` (one object per line).
    """
    reader = spark.readStream.schema(QUOTE_FEED).format(fmt).option("pathGlobFilter", pattern)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing)


def keep_lines(batch: DataFrame, epoch_id: int, paths: StreamPaths) -> DataFrame:
    """Keep a micro-batch's raw lines and return every kept line of the delivery batches it touches.

    Lines go to ``landed_lines/epoch=<id>`` and the batch ids they contain to a
    small index, ``batch_index/epoch=<id>`` (a replay rewrites both folders with
    the same content). Usually a delivery batch arrives within one file, so the
    index shows no earlier epoch holding it and the micro-batch's own lines are
    returned. When a batch was split across micro-batches, only the earlier
    epochs that hold part of it are read back.
    """
    spark = batch.sparkSession
    folder = f"{paths.bronze}/{EPOCH_COL}={epoch_id}"
    batch.select(*QUOTE_FEED.fieldNames()).write.mode("overwrite").parquet(folder)
    mine = spark.read.schema(QUOTE_FEED).parquet(folder)
    touched = mine.select("batch_id").distinct()
    touched.write.mode("overwrite").parquet(f"{paths.batch_index}/{EPOCH_COL}={epoch_id}")
    index = spark.read.schema(BATCH_INDEX).parquet(paths.batch_index).where(F.col(EPOCH_COL) < epoch_id)
    mine_ids = bounded_broadcast(spark.read.schema(BATCH_INDEX).parquet(f"{paths.batch_index}/{EPOCH_COL}={epoch_id}").select("batch_id"))
    earlier = sorted(row[0] for row in index.join(mine_ids, "batch_id", "left_semi").select(EPOCH_COL).distinct().collect())
    if not earlier:
        return mine
    folders = [folder] + [f"{paths.bronze}/{EPOCH_COL}={e}" for e in earlier]
    every = spark.read.schema(QUOTE_FEED).parquet(*folders)
    return every.join(mine_ids, "batch_id", "left_semi").select(*QUOTE_FEED.fieldNames())


def _read_prices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(STREAM_PRICES).parquet(paths.prices)


def init_prices(spark: SparkSession, paths: StreamPaths, stored: DataFrame) -> None:
    """Create the streamed price table from the stored prices (no lineage) unless it exists."""
    if is_ready(spark, paths.prices):
        finish_overwrites(spark, paths.prices, MONTH_COL)
        return
    seeded = stored.select(
        *STOCK_PRICES.fieldNames(),
        F.lit(None).cast("timestamp_ntz").alias("src_fetched_at"),
        F.lit(None).cast("bigint").alias("src_batch_id"),
        F.trunc("trade_date", "month").alias(MONTH_COL),
    )
    replace_table(seeded, paths.prices, MONTH_COL)
    mark_ready(spark, paths.prices)


def merge_lines(lines: DataFrame, paths: StreamPaths, epoch_id: int, run_ts: dt.datetime) -> DataFrame:
    """Clean the touched delivery batches and merge their newest rows into the price table.

    Returns the distinct tickers whose rows changed (for downstream refreshes).
    """
    spark = lines.sparkSession
    bars = clean.clean_feed_ordered(lines)
    newest = latest_per_key(bars, PRICE_KEY, ["fetched_at", "batch_id"], PRICE_VALUE_COLUMNS + ["fetched_at", "batch_id"])
    source = newest.select(
        *[F.col(c) for c in STOCK_PRICES.fieldNames() if c != "load_ts"],
        F.lit(run_ts).cast("timestamp_ntz").alias("load_ts"),
        F.col("fetched_at").alias("src_fetched_at"),
        F.col("batch_id").alias("src_batch_id"),
    )
    work = f"{paths.staging}/epoch-{epoch_id}"
    source = stage(source, f"{work}/incoming")
    stored = in_months(_read_prices(spark, paths), month_list(source)).drop(MONTH_COL)
    merged = upsert_newer(stored, source, PRICE_KEY, LINEAGE).withColumn(MONTH_COL, F.trunc("trade_date", "month"))
    overwrite_parts(merged, paths.prices, MONTH_COL)
    tickers = source.select("symbol").distinct()
    return tickers


def refresh_indicators(spark: SparkSession, paths: StreamPaths, tickers: DataFrame, run_ts: dt.datetime) -> None:
    """Recompute the indicators of ``tickers`` over their full price history and replace
    their ticker buckets in the indicator table. A late trading day thus updates the
    indicators of every later day of its ticker."""
    bucket = F.pmod(F.hash("symbol"), F.lit(INDICATOR_BUCKETS))
    touched = bounded_broadcast(tickers.select(bucket.alias(BUCKET_COL)).distinct())
    prices = _read_prices(spark, paths).drop(MONTH_COL).withColumn(BUCKET_COL, bucket)
    prices = prices.join(touched, BUCKET_COL, "left_semi").select(*STOCK_PRICES.fieldNames())
    rows = ind.indicators(prices, run_ts).withColumn(BUCKET_COL, bucket)
    overwrite_parts(rows, paths.indicators, BUCKET_COL)


def init_indicators(spark: SparkSession, paths: StreamPaths, run_ts: dt.datetime) -> None:
    """Build the indicator table for every ticker of the price table."""
    bucket = F.pmod(F.hash("symbol"), F.lit(INDICATOR_BUCKETS))
    rows = ind.indicators(streamed_prices(spark, paths), run_ts).withColumn(BUCKET_COL, bucket)
    replace_table(rows, paths.indicators, BUCKET_COL)
    mark_ready(spark, paths.indicators)


QUALITY_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("lines", LongType()),
        StructField("kept", LongType()),
        StructField("no_symbol", LongType()),
        StructField("bad_date", LongType()),
        StructField("no_close", LongType()),
        StructField("duplicate", LongType()),
        StructField(BUCKET_COL, IntegerType()),
    ]
)
QUALITY_BUCKETS = 64


def refresh_quality(lines: DataFrame, paths: StreamPaths) -> None:
    """Recount the touched delivery batches from all their lines and replace their rows."""
    counts = deliveries.batch_quality(lines)
    bucket = F.pmod(F.hash("batch_id"), F.lit(QUALITY_BUCKETS))
    counts = counts.withColumn(BUCKET_COL, bucket)
    spark = lines.sparkSession
    touched = bounded_broadcast(counts.select(BUCKET_COL).distinct())
    if is_ready(spark, paths.quality):
        kept = spark.read.schema(QUALITY_SCHEMA).parquet(paths.quality).join(touched, BUCKET_COL, "left_semi")
        kept = kept.join(counts.select("batch_id"), "batch_id", "left_anti")
        counts = kept.unionByName(counts)
    overwrite_parts(counts.select(*QUALITY_SCHEMA.fieldNames()), paths.quality, BUCKET_COL)
    if not is_ready(spark, paths.quality):
        mark_ready(spark, paths.quality)


def run_stream(
    spark: SparkSession,
    stream: DataFrame,
    paths: StreamPaths,
    name: str,
    handler,
    once: bool = True,
):
    """Start a ``foreachBatch`` query with its checkpoint under ``paths``; with ``once``,
    process everything available and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", paths.checkpoint(name))
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    landing: str,
    stored: DataFrame,
    paths: StreamPaths,
    run_ts: dt.datetime,
    pattern: str = "*.parquet",
    with_indicators: bool = False,
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
):
    """Keep the price table (and optionally the indicators) merged with landed files."""
    init_prices(spark, paths, stored)
    if with_indicators and is_ready(spark, paths.indicators):
        finish_overwrites(spark, paths.indicators, BUCKET_COL)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        lines = keep_lines(batch, epoch_id, paths)
        tickers = merge_lines(lines, paths, epoch_id, run_ts)
        if with_indicators:
            # The first micro-batch builds the whole table; later ones refresh their tickers.
            if is_ready(spark, paths.indicators):
                refresh_indicators(spark, paths, tickers, run_ts)
            else:
                init_indicators(spark, paths, run_ts)
        remove_own(spark, f"{paths.staging}/epoch-{epoch_id}")

    query = run_stream(spark, landed_stream(spark, landing, pattern, files_per_trigger, fmt), paths, "prices", handle)
    if with_indicators and not is_ready(spark, paths.indicators):
        init_indicators(spark, paths, run_ts)
    return query


def quality_stream(
    spark: SparkSession,
    landing: str,
    paths: StreamPaths,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
):
    """Keep per-batch quality counts current as landed files arrive."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        refresh_quality(keep_lines(batch, epoch_id, StreamPaths(f"{paths.root}/quality")), paths)

    if is_ready(spark, paths.quality):
        finish_overwrites(spark, paths.quality, BUCKET_COL)
    return run_stream(spark, landed_stream(spark, landing, pattern, files_per_trigger, fmt), paths, "quality", handle)


def streamed_prices(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _read_prices(spark, paths).select(*STOCK_PRICES.fieldNames())


def streamed_indicators(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    if not exists(spark, paths.indicators):
        return spark.createDataFrame([], INDICATORS)
    return spark.read.parquet(paths.indicators).select(*INDICATORS.fieldNames())


def streamed_quality(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    if not exists(spark, paths.quality):
        return spark.createDataFrame([], QUALITY_SCHEMA).drop(BUCKET_COL)
    return spark.read.schema(QUALITY_SCHEMA).parquet(paths.quality).drop(BUCKET_COL)
