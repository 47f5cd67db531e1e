"""Cleaning landed long quote lines into typed daily bars.

Each delivery batch is cleaned on its own, in this order (the order changes the
result):

1. normalise the ticker and drop lines without one;
2. parse the bar time to its wall-clock trading date and drop lines without one;
3. adjusted-close fallback, all or nothing per ticker and batch: when no line
   of the ticker has an adjusted close, every line takes its close;
4. drop lines without a close;
5. volume to BIGINT when whole;
6. per batch, ticker and day keep the line with the lowest ``seq``.

Steps 3 and 6 are computed from one aggregate per ``(batch_id, symbol,
trade_date)``: whether any line has an adjusted close, and the first complete
line as ``min(struct(seq, ...))``. Spark combines it map-side, so exact copies
of a line (rows equal in ``batch_id`` and ``seq``), however many, shrink to one
row per task before the shuffle. The all-or-nothing fallback is then a window
over ``(batch_id, symbol)`` on those reduced rows, one per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barframe.functions import nan_to_null, normalize_symbol, parse_trade_date, whole_long

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]
BAR_COLUMNS = ["batch_id", "symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume"]

REASON_NO_SYMBOL = "NO_SYMBOL"
REASON_BAD_DATE = "BAD_DATE"
REASON_NO_CLOSE = "NO_CLOSE"
REASON_DUPLICATE = "DUPLICATE"


def prepare_lines(feed: DataFrame) -> DataFrame:
    """Normalised view of landed lines: ticker, trading date, NaN as NULL.

    Keeps every line; ``raw_symbol`` and ``quote_ts`` stay as landed.
    """
    return feed.select(
        "batch_id",
        "seq",
        "fetched_at",
        F.col("symbol").alias("raw_symbol"),
        "quote_ts",
        normalize_symbol("symbol").alias("symbol"),
        parse_trade_date("quote_ts").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        nan_to_null("volume").alias("volume"),
    )


def usable_lines(feed: DataFrame) -> DataFrame:
    """Lines with a ticker and a parseable trading date, normalised."""
    return prepare_lines(feed).where(F.col("symbol").isNotNull() & F.col("trade_date").isNotNull())


def fill_adj_close(lines: DataFrame, group=("batch_id", "symbol")) -> DataFrame:
    """All-or-nothing adjusted-close fallback per ``group``, one output row per line.

    When no line of the group has an adjusted close, every line takes its close
    and ``filled`` is true; otherwise every line keeps its own value, NULL
    included. Expects NaN already turned into NULL.

    The group flag is an aggregate (combined map-side) joined back to the
    lines, so a group with very many lines is split across tasks by adaptive
    skew-join handling rather than sorted in one window partition.
    """
    group = list(group)
    flags = lines.groupBy(*group).agg(F.max(F.col("adj_close").isNotNull()).alias("_has_adj"))
    out = lines.join(flags, group)
    return (
        out.withColumn("filled", ~F.col("_has_adj"))
        .withColumn("adj_close", F.when(F.col("filled"), F.col("close")).otherwise(F.col("adj_close")))
        .drop("_has_adj")
    )


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Lines that have a ticker, a trading date and a close."""
    return lines.where(
        F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("close").isNotNull()
    )


def first_per_key(lines: DataFrame, keys, order: str = "seq", values=()) -> DataFrame:
    """Per key, the values of the line with the lowest ``order``, and the count of the others.

    An aggregate of ``min(struct(order, values...))`` rather than a ranking
    window: Spark combines it map-side, so a key repeated many times is reduced
    before the shuffle. Lines with equal ``order`` are identical copies.
    """
    values = list(values)
    first = F.min(F.struct(F.col(order), *[F.col(v) for v in values])).alias("_first")
    out = lines.groupBy(*keys).agg(first, (F.count(F.lit(1)) - 1).alias("dropped"))
    return out.select(*keys, F.col(f"_first.{order}").alias(order), *[F.col(f"_first.{v}").alias(v) for v in values], "dropped")


KEPT_VALUES = ["open", "high", "low", "close", "adj_close", "volume", "fetched_at"]


def day_firsts(lines: DataFrame, has_adj, values=KEPT_VALUES) -> DataFrame:
    """Per ``(batch_id, symbol, trade_date)``: the first line with a close and the adjusted-close flag.

    ``has_adj`` is a boolean column telling whether a line carries an adjusted
    close. The fallback is applied per ``(batch_id, symbol)`` over these rows;
    keys whose lines all lack a close are dropped after it.
    """
    first = F.min(F.when(F.col("close").isNotNull(), F.struct("seq", *values))).alias("_first")
    per_day = lines.groupBy("batch_id", "symbol", "trade_date").agg(F.max(has_adj).alias("_has_adj"), first)
    fallback = ~F.max("_has_adj").over(Window.partitionBy("batch_id", "symbol"))
    kept = per_day.withColumn("_fallback", fallback).where(F.col("_first").isNotNull())
    adj = F.when(F.col("_fallback"), F.col("_first.close")).otherwise(F.col("_first.adj_close"))
    return kept.select(
        "batch_id",
        "symbol",
        "trade_date",
        *[(adj if v == "adj_close" else F.col(f"_first.{v}")).alias(v) for v in values],
        F.col("_first.seq").alias("seq"),
    )


def clean_lines(feed: DataFrame) -> DataFrame:
    """Clean landed long lines into bars: one row per ``(batch_id, symbol, trade_date)``.

    ``feed`` has the landed feed columns. The result has the columns of
    ``BAR_COLUMNS`` plus ``seq`` (the kept line) and ``fetched_at`` (one value
    per batch), which orders deliveries in merges.
    """
    bars = day_firsts(usable_lines(feed), F.col("adj_close").isNotNull())
    return bars.select(
        "batch_id", "symbol", "trade_date", "open", "high", "low", "close", "adj_close",
        whole_long("volume").alias("volume"), "seq", "fetched_at",
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Clean bars with exactly the columns of ``BAR_COLUMNS``."""
    return clean_lines(feed).select(*BAR_COLUMNS)


def clean_feed_ordered(feed: DataFrame) -> DataFrame:
    """Clean bars with each batch's ``fetched_at``, for merging deliveries in fetch order."""
    return clean_lines(feed).select(*BAR_COLUMNS, "fetched_at")


def with_batch_list(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Attach each batch's ``list_id`` (the watchlist the fetch served) to clean bars."""
    lists = feed.groupBy("batch_id").agg(F.max("list_id").alias("list_id"))
    return bars.join(lists, "batch_id")


def with_batch_order(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Attach each batch's ``fetched_at`` to clean bars (one value per batch)."""
    fetch = feed.groupBy("batch_id").agg(F.max("fetched_at").alias("fetched_at"))
    return bars.join(fetch, "batch_id")


def classify_lines(feed: DataFrame) -> DataFrame:
    """Landed lines with the first reason cleaning rejects them, as counted pieces.

    Reasons, in order: no ticker, unparseable bar time, no close, and a
    duplicate of a kept line (a lower ``seq`` of the same batch, ticker and day,
    or an exact repeat of the kept line).

    Exact copies (rows equal in ``batch_id`` and ``seq``) are first combined
    per input task into one piece with a ``copies`` count, so a line repeated
    very many times never fills one task. Each piece carries ``kept`` (0 or 1)
    and ``rejected`` (copies not kept) under ``reason``; kept plus rejected
    over all pieces equals all lines.
    """
    lines = prepare_lines(feed).withColumn("_task", F.spark_partition_id())
    pieces = lines.groupBy("batch_id", "seq", "_task").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c, ignorenulls=False).alias(c) for c in ["raw_symbol", "quote_ts", "symbol", "trade_date", "close"]],
    )
    complete = F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("close").isNotNull()
    # Incomplete pieces sort after complete ones, so they never push a complete line's rank up.
    w = Window.partitionBy("batch_id", "symbol", "trade_date").orderBy((~complete).alias("incomplete"), "seq", "_task")
    first = complete & (F.row_number().over(w) == 1)
    reason = (
        F.when(F.col("symbol").isNull(), F.lit(REASON_NO_SYMBOL))
        .when(F.col("trade_date").isNull(), F.lit(REASON_BAD_DATE))
        .when(F.col("close").isNull(), F.lit(REASON_NO_CLOSE))
        .otherwise(F.lit(REASON_DUPLICATE))
    )
    kept = F.when(first, F.lit(1)).otherwise(F.lit(0))
    return pieces.select(
        "batch_id", "seq", "raw_symbol", "quote_ts", "copies", reason.alias("reason"),
        kept.cast("bigint").alias("kept"), (F.col("copies") - kept).cast("bigint").alias("rejected"),
    )


def rejected_lines(feed: DataFrame) -> DataFrame:
    """One row per rejected landed line (repeats included): batch_id, seq, raw_symbol, quote_ts, reason."""
    pieces = classify_lines(feed).where(F.col("rejected") > 0)
    return pieces.select(
        "batch_id", "seq", "raw_symbol", "quote_ts", "reason", F.explode(F.sequence(F.lit(1), F.col("rejected").cast("int"))).alias("_n")
    ).drop("_n")
