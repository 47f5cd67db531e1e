"""Technical indicators over stored daily prices, per ticker.

All windows count rows, not calendar days, and accept partial frames, so the
moving average and RSI are never NULL. They share one specification,
``partitionBy(symbol).orderBy(trade_date)``, so the whole indicator table costs
one exchange and one sort. A ticker's series holds one row per trading day, so
a partition's size is bounded by the calendar, not by how much data a ticker
attracts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barframe.operators.merge import dedupe_stored

OVERBOUGHT = "OVERBOUGHT"
OVERSOLD = "OVERSOLD"
NEUTRAL = "NEUTRAL"


def series_window(key: str = "symbol", order: str = "trade_date"):
    return Window.partitionBy(key).orderBy(order)


def indicator_input(prices: DataFrame) -> DataFrame:
    """Stored rows with a close, one per ticker and day (latest load, then larger close)."""
    return dedupe_stored(prices.select("symbol", "trade_date", "close", "load_ts"), require="close")


def price_change(df: DataFrame) -> DataFrame:
    """``price_change``: close minus the previous row's close; NULL on the first row."""
    return df.withColumn("price_change", F.col("close") - F.lag("close", 1).over(series_window()))


def momentum(df: DataFrame, n: int = 10) -> DataFrame:
    """``price_momentum``: close minus the close ``n`` rows earlier (a difference, not a ratio)."""
    return df.withColumn("price_momentum", F.col("close") - F.lag("close", n).over(series_window()))


def moving_average(df: DataFrame, n: int = 20) -> DataFrame:
    """``ma_<n>``: mean close of the current row and up to ``n - 1`` before it."""
    return df.withColumn(f"ma_{n}", F.avg("close").over(series_window().rowsBetween(1 - n, 0)))


def gain_loss(df: DataFrame) -> DataFrame:
    """``gain`` and ``loss``: the positive and negative parts of ``price_change``; 0 and 0 when NULL."""
    d = F.col("price_change")
    return df.withColumn("gain", F.when(d > 0, d).otherwise(F.lit(0.0))).withColumn(
        "loss", F.when(d < 0, -d).otherwise(F.lit(0.0))
    )


def avg_gain_loss(df: DataFrame, n: int = 14) -> DataFrame:
    """``avg_gain`` and ``avg_loss``: plain means over the current row and up to ``n - 1`` before it."""
    w = series_window().rowsBetween(1 - n, 0)
    return df.withColumn("avg_gain", F.avg("gain").over(w)).withColumn("avg_loss", F.avg("loss").over(w))


def rsi_value(avg_gain, avg_loss):
    """RSI from simple averages: 100 when there is no loss, else ``100 - 100 / (1 + gain/loss)``."""
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss))


def rsi(df: DataFrame, n: int = 14) -> DataFrame:
    """``rsi_<n>`` by simple averages; a first row or a flat stretch scores 100."""
    out = avg_gain_loss(gain_loss(price_change(df)), n)
    return out.withColumn(f"rsi_{n}", rsi_value(F.col("avg_gain"), F.col("avg_loss")))


def indicators(prices: DataFrame, run_ts: dt.datetime, ma_n: int = 20, mom_n: int = 10, rsi_n: int = 14) -> DataFrame:
    """The indicator table: close, moving average, momentum and RSI per ticker and day.

    ``prices`` has the stored price columns. Output columns: trade_date,
    symbol, close, ma_20, price_momentum, rsi_14, load_ts (= ``run_ts``).
    """
    base = indicator_input(prices)
    w = series_window()
    change = F.col("close") - F.lag("close", 1).over(w)
    staged = base.select(
        "symbol",
        "trade_date",
        "close",
        F.avg("close").over(w.rowsBetween(1 - ma_n, 0)).alias(f"ma_{ma_n}"),
        (F.col("close") - F.lag("close", mom_n).over(w)).alias("price_momentum"),
        F.when(change > 0, change).otherwise(F.lit(0.0)).alias("gain"),
        F.when(change < 0, -change).otherwise(F.lit(0.0)).alias("loss"),
    )
    frame = w.rowsBetween(1 - rsi_n, 0)
    return staged.select(
        "trade_date",
        "symbol",
        "close",
        f"ma_{ma_n}",
        "price_momentum",
        rsi_value(F.avg("gain").over(frame), F.avg("loss").over(frame)).alias(f"rsi_{rsi_n}"),
        F.lit(run_ts).cast("timestamp_ntz").alias("load_ts"),
    )


def rsi_zone(rsi_col, high: float = 70.0, low: float = 30.0, digits: int = 6):
    """Zone label: above ``high`` overbought, below ``low`` oversold, else neutral.

    The RSI is rounded to ``digits`` decimals first, so a value that is 70 up
    to floating-point noise counts as exactly 70 (neutral).
    """
    r = F.round(rsi_col, digits)
    return F.when(r > high, F.lit(OVERBOUGHT)).when(r < low, F.lit(OVERSOLD)).otherwise(F.lit(NEUTRAL))


def rsi_zones(ind: DataFrame, high: float = 70.0, low: float = 30.0) -> DataFrame:
    return ind.select("symbol", "trade_date", "rsi_14", rsi_zone(F.col("rsi_14"), high, low).alias("zone"))


def price_trend(ind: DataFrame) -> DataFrame:
    """Chart dataset: close beside its moving average."""
    return ind.select("symbol", "trade_date", "close", "ma_20")


def slice_series(ind: DataFrame, symbols, start: dt.date, end: dt.date) -> DataFrame:
    """Indicator rows of ``symbols`` with ``start <= trade_date <= end``.

    Apply after the windows: the windows see each ticker's full history, so
    slicing never changes a value. The ticker filter is pushed below the
    windows by Catalyst (it is on the partition key); the date filter rightly
    stays above them.
    """
    return ind.where(F.col("symbol").isin(list(symbols)) & F.col("trade_date").between(F.lit(start), F.lit(end))).select(
        "symbol", "trade_date", "close", "ma_20", "price_momentum", "rsi_14"
    )


def latest_per_symbol(ind: DataFrame) -> DataFrame:
    """Each ticker's most recent indicator row with its RSI zone.

    A ``max(struct(trade_date, ...))`` aggregate, combined map-side.
    """
    cols = ["close", "ma_20", "price_momentum", "rsi_14"]
    best = F.max(F.struct("trade_date", *cols)).alias("_last")
    out = ind.groupBy("symbol").agg(best)
    return out.select(
        "symbol",
        F.col("_last.trade_date").alias("trade_date"),
        *[F.col(f"_last.{c}").alias(c) for c in cols],
        rsi_zone(F.col("_last.rsi_14")).alias("zone"),
    )


def ma_crossovers(ind: DataFrame) -> DataFrame:
    """Rows where the close moves to the other side of its moving average."""
    state = F.when(F.col("close") > F.col("ma_20"), F.lit("ABOVE")).otherwise(F.lit("BELOW"))
    w = series_window()
    staged = ind.select("symbol", "trade_date", "close", "ma_20", state.alias("state"))
    staged = staged.withColumn("prev_state", F.lag("state", 1).over(w))
    return staged.where(F.col("prev_state").isNotNull() & (F.col("state") != F.col("prev_state"))).select(
        "symbol",
        "trade_date",
        "close",
        "ma_20",
        F.when(F.col("state") == "ABOVE", F.lit("UP")).otherwise(F.lit("DOWN")).alias("direction"),
    )


def rsi_zone_episodes(ind: DataFrame) -> DataFrame:
    """Maximal runs of consecutive overbought or oversold rows per ticker.

    Gaps and islands: a run starts where the zone differs from the previous
    row's; a running count of starts numbers the runs. The aggregate per run
    shares the ticker partitioning, so no further exchange is needed.
    """
    w = series_window()
    zoned = ind.select("symbol", "trade_date", "rsi_14", rsi_zone(F.col("rsi_14")).alias("zone"))
    starts = F.when(F.lag("zone", 1).over(w).eqNullSafe(F.col("zone")), F.lit(0)).otherwise(F.lit(1))
    zoned = zoned.withColumn("_start", starts)
    zoned = zoned.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = zoned.where(F.col("zone") != NEUTRAL).groupBy("symbol", "_run", "zone").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"),
        F.max("rsi_14").alias("_hi"),
        F.min("rsi_14").alias("_lo"),
    )
    return runs.select(
        "symbol",
        "start_date",
        "end_date",
        "zone",
        "rows",
        F.when(F.col("zone") == OVERBOUGHT, F.col("_hi")).otherwise(F.col("_lo")).alias("peak_rsi"),
    )
