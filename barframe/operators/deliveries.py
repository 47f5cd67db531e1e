"""Views of the landed deliveries: corrections, lateness, hot keys and per-batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barframe.operators.clean import (
    REASON_BAD_DATE,
    REASON_DUPLICATE,
    REASON_NO_CLOSE,
    REASON_NO_SYMBOL,
    classify_lines,
)
from barframe.operators.merge import running_total

BATCH_ORDER = ["fetched_at", "batch_id"]


def feed_corrections(bars: DataFrame) -> DataFrame:
    """Clean rows whose close or volume differs (NULL equal to NULL) from the previous
    delivery of the same key, deliveries ordered by fetch time then batch.

    ``bars`` are clean bars with ``fetched_at``. A key's deliveries are at most
    one per batch, so the window partitions stay small even for a hot ticker,
    whose keys spread over its trading days.
    """
    w = Window.partitionBy("symbol", "trade_date").orderBy(*BATCH_ORDER)
    staged = bars.select(
        "symbol",
        "trade_date",
        "batch_id",
        "close",
        "volume",
        F.lag("batch_id", 1).over(w).alias("prev_batch_id"),
        F.lag("close", 1).over(w).alias("prev_close"),
        F.lag("volume", 1).over(w).alias("prev_volume"),
        F.row_number().over(w).alias("_n"),
    )
    changed = ~(F.col("close").eqNullSafe(F.col("prev_close")) & F.col("volume").eqNullSafe(F.col("prev_volume")))
    return staged.where((F.col("_n") > 1) & changed).select(
        "symbol", "trade_date", "prev_batch_id", "batch_id", "prev_close", "close", "prev_volume", "volume"
    )


def late_deliveries(bars: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per ticker: distinct trading days, days first delivered more than
    ``late_after_days`` after the trading day, and the largest such lag."""
    first = bars.groupBy("symbol", "trade_date").agg(F.min("fetched_at").alias("first_fetch"))
    lag = F.datediff(F.to_date("first_fetch"), F.col("trade_date"))
    return (
        first.withColumn("lag_days", lag)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("lag_days") > late_after_days, True)).alias("late_keys"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def latency_by_list(bars: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per watchlist: how long its clean bars take to first arrive after the trading day.

    ``bars`` are clean bars with ``fetched_at`` and ``list_id``. For each list
    and key the first arrival is the earliest fetch among that list's batches;
    lag = days from the trading day to that fetch date. One row per list:
    keys, late_keys (lag above ``late_after_days``), mean_lag_days and
    max_lag_days. Two map-side-combined aggregates, no window.
    """
    first = bars.groupBy("list_id", "symbol", "trade_date").agg(F.min("fetched_at").alias("first_fetch"))
    lag = F.datediff(F.to_date("first_fetch"), F.col("trade_date"))
    return (
        first.withColumn("lag_days", lag)
        .groupBy("list_id")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.count(F.when(F.col("lag_days") > late_after_days, True)).alias("late_keys"),
            F.avg("lag_days").alias("mean_lag_days"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def symbol_row_skew(lines: DataFrame, total_lines: int) -> DataFrame:
    """Lines per normalised ticker, their share of ``total_lines``, and batches.

    ``lines`` come from ``prepare_lines``; blank tickers form one NULL group.
    ``total_lines`` is a single number counted beforehand, so no task has to
    see every group to compute shares.
    """
    per = lines.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("batch_id").alias("batches"),
    )
    return per.select("symbol", "lines", (F.col("lines") / F.lit(float(max(total_lines, 1)))).alias("share"), "batches")


def distinct_keys_per_fetch_date(lines: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per fetch date: exact line count and the number of distinct ticker-days.

    By default the distinct count is exact: lines are first reduced to distinct
    (fetch date, ticker, day) keys, combined map-side, and then counted, so the
    shuffle carries at most one row per key and task. On a day the key space is
    bounded by tickers times trading days, which keeps that cheap. With ``rsd``
    a HyperLogLog++ sketch of that relative standard deviation is used instead,
    for key spaces too large to shuffle; a sketch can miss by a key or more on
    small counts.
    """
    usable = lines.where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())
    fetch_date = F.to_date("fetched_at").alias("fetch_date")
    if rsd is not None:
        return usable.groupBy(fetch_date).agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct(F.struct("symbol", "trade_date"), rsd).alias("distinct_keys"),
        )
    per_key = usable.groupBy(fetch_date, "symbol", "trade_date").agg(F.count(F.lit(1)).alias("_lines"))
    return per_key.groupBy("fetch_date").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )


def batch_quality(feed: DataFrame) -> DataFrame:
    """Per batch: lines, kept rows and rejected lines by reason (repeats counted)."""
    pieces = classify_lines(feed)

    def rejected(reason):
        return F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("rejected"))), F.lit(0)).cast("bigint")

    return pieces.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.sum("kept").cast("bigint").alias("kept"),
        rejected(REASON_NO_SYMBOL).alias("no_symbol"),
        rejected(REASON_BAD_DATE).alias("bad_date"),
        rejected(REASON_NO_CLOSE).alias("no_close"),
        rejected(REASON_DUPLICATE).alias("duplicate"),
    )


def batch_row_status(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Per landed batch: its fetch time, clean rows, and 'EMPTY' or 'LOADED'."""
    batches = feed.groupBy("batch_id").agg(F.max("fetched_at").alias("fetched_at"))
    counts = bars.groupBy("batch_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    out = batches.join(counts, "batch_id", "left").withColumn("clean_rows", F.coalesce("clean_rows", F.lit(0)))
    status = F.when(F.col("clean_rows") == 0, F.lit("EMPTY")).otherwise(F.lit("LOADED"))
    return out.select("batch_id", "fetched_at", F.col("clean_rows").cast("bigint").alias("clean_rows"), status.alias("status"))


def load_summary(feed: DataFrame, bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Per batch: lines delivered, clean rows, keys it adds, and the stored row
    count after it and every earlier batch are merged.

    ``bars`` are clean bars with ``fetched_at``. A key is new in the batch that
    first delivers it (fetch order) unless the stored table already has it.
    The row count after each batch is the stored count plus a running total of
    new keys, computed per fetch date and offset by earlier dates, so no task
    holds every batch. The per-batch table is checkpointed to the session's
    checkpoint folder.
    """
    batches = feed.groupBy("batch_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("lines_in")
    )
    loaded = bars.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    first = bars.groupBy("symbol", "trade_date").agg(F.min(F.struct(*BATCH_ORDER)).alias("_first"))
    stored_keys = stored.select("symbol", "trade_date").distinct()
    fresh = first.join(stored_keys, ["symbol", "trade_date"], "left_anti")
    new_keys = fresh.groupBy(F.col("_first.batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("new_keys"))
    per_batch = batches.join(loaded, "batch_id", "left").join(new_keys, "batch_id", "left").select(
        "batch_id",
        "fetched_at",
        "lines_in",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
        F.to_date("fetched_at").alias("_bucket"),
    )
    # One row per batch: cut the lineage here, so the running total, which reads
    # the table twice, does not clean the feed twice.
    per_batch = per_batch.checkpoint()
    stored_rows = stored.count()
    totals = running_total(per_batch, BATCH_ORDER, "new_keys", "_bucket", "_cum")
    return totals.select(
        "batch_id", "lines_in", "rows_loaded", "new_keys", (F.lit(stored_rows) + F.col("_cum")).cast("bigint").alias("total_after")
    )
