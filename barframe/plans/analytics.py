"""Indicator jobs over the stored price table, and the dashboard datasets built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.operators import indicators as ind
from barframe.operators.shaping import sort_series
from barframe.operators import history as history_ops
from barframe.plans.defaults import HISTORY_INSTANT, LOAD_RUN_TS, SLICE_END, SLICE_START
from barframe.schemas import INDICATORS
from barframe.session import run_folder
from barframe.sources import read_table
from barframe.sources.store import read_back, replace_table


def _prices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stock_prices")


def indicator_rows(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """The indicator table as a lazy plan (not written)."""
    return ind.indicators(_prices(spark, base), run_ts)


def build_stock_analytics(
    spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, target: str | None = None
) -> DataFrame:
    """Rebuild the indicator table in full and return a scan of it.

    Moving average (20 rows), momentum (10 rows) and RSI (14 rows, simple
    means) per ticker and trading day with a close.
    """
    target = target or f"{run_folder(spark, 'indicators')}/stock_analytics"
    # Files sorted by ticker and day let ticker filters skip row groups; the
    # windows already deliver that order, so the sort costs nothing.
    replace_table(sort_series(indicator_rows(spark, base, run_ts), within_partitions=True), target)
    return read_back(spark, target, INDICATORS)


def _series(spark, base):
    return ind.indicator_input(_prices(spark, base)).select("symbol", "trade_date", "close")


def price_change(spark: SparkSession, base: str) -> DataFrame:
    """Day-over-day close change per ticker."""
    return ind.price_change(_series(spark, base)).select("symbol", "trade_date", "close", "price_change")


def price_momentum(spark: SparkSession, base: str) -> DataFrame:
    """Close minus the close ten rows earlier, per ticker."""
    return ind.momentum(_series(spark, base), 10).select("symbol", "trade_date", "close", "price_momentum")


def moving_average_20(spark: SparkSession, base: str) -> DataFrame:
    """Mean close of the current and up to 19 preceding rows, per ticker."""
    return ind.moving_average(_series(spark, base), 20).select("symbol", "trade_date", "close", "ma_20")


def gain_loss(spark: SparkSession, base: str) -> DataFrame:
    """Each close change split into a non-negative gain and loss."""
    out = ind.gain_loss(ind.price_change(_series(spark, base)))
    return out.select("symbol", "trade_date", "price_change", "gain", "loss")


def avg_gain_loss_14(spark: SparkSession, base: str) -> DataFrame:
    """Fourteen-row simple means of gain and loss."""
    out = ind.avg_gain_loss(ind.gain_loss(ind.price_change(_series(spark, base))), 14)
    return out.select("symbol", "trade_date", "avg_gain", "avg_loss")


def rsi_14(spark: SparkSession, base: str) -> DataFrame:
    """Fourteen-row RSI by simple means."""
    return ind.rsi(_series(spark, base), 14).select("symbol", "trade_date", "close", "rsi_14")


def price_trend(spark: SparkSession, base: str) -> DataFrame:
    """Chart dataset: close beside its 20-row moving average."""
    return ind.price_trend(indicator_rows(spark, base))


def rsi_zones(spark: SparkSession, base: str) -> DataFrame:
    """Chart dataset: RSI labelled overbought (> 70), oversold (< 30) or neutral."""
    return ind.rsi_zones(indicator_rows(spark, base))


def default_slice_symbols(prices: DataFrame, count: int = 3, benchmark: str = "IDXA") -> list[str]:
    """The benchmark ticker plus the alphabetically first ``count`` other tickers.

    Reads only the distinct ticker column and brings ``count`` names to the
    driver.
    """
    first = (
        prices.select("symbol")
        .where(~F.col("symbol").startswith("IDX"))
        .distinct()
        .orderBy("symbol")
        .limit(count)
        .collect()
    )
    return [benchmark] + [row.symbol for row in first]


def slice_series(
    spark: SparkSession,
    base: str,
    symbols: list[str] | None = None,
    start: dt.date = SLICE_START,
    end: dt.date = SLICE_END,
) -> DataFrame:
    """Dashboard filter: indicator rows of chosen tickers in an inclusive date range.

    The windows run over each ticker's full history; only then are rows
    filtered.
    """
    if symbols is None:
        symbols = default_slice_symbols(_prices(spark, base))
    return ind.slice_series(indicator_rows(spark, base), symbols, start, end)


def latest_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard tile: each ticker's most recent indicator row and zone."""
    return ind.latest_per_symbol(indicator_rows(spark, base))


def ma_crossovers(spark: SparkSession, base: str) -> DataFrame:
    """Days when the close crosses its 20-row moving average."""
    return ind.ma_crossovers(indicator_rows(spark, base))


def rsi_zone_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive overbought or oversold rows per ticker."""
    return ind.rsi_zone_episodes(indicator_rows(spark, base))


def indicators_as_of(
    spark: SparkSession, base: str, instant: dt.datetime = HISTORY_INSTANT, run_ts: dt.datetime = LOAD_RUN_TS
) -> DataFrame:
    """The indicator table recomputed from the prices the history held at ``instant``.

    Shows how later corrections moved averages, momentum and RSI.

    Versions valid at ``instant`` stand in for stored prices (two open versions
    of a key count once, as stored duplicates do).
    """
    prices = history_ops.as_of(read_table(spark, base, "stock_snapshot"), instant, keep_load_ts=True)
    return ind.indicators(prices, run_ts)
