"""Data-quality jobs over stored prices, forecasts and the indicator table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.operators import quality
from barframe.operators import watchlists as wl
from barframe.plans.analytics import indicator_rows
from barframe.plans.defaults import LOAD_RUN_TS, STALE_AS_OF, STALE_DAYS
from barframe.plans.forecasting import final_rows
from barframe.sources import read_table

PRICE_REQUIRED = ["trade_date", "symbol", "close"]
FORECAST_REQUIRED = ["symbol", "ts", "predicted_close", "model_name", "trained_at", "horizon_d"]


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """NULL counts in the required columns of stored prices and stored forecasts."""
    prices = quality.null_counts(read_table(spark, base, "stock_prices"), "stock_prices", PRICE_REQUIRED)
    forecasts = quality.null_counts(read_table(spark, base, "forecasts"), "forecasts", FORECAST_REQUIRED)
    return prices.unionByName(forecasts)


def check_unique_prices(spark: SparkSession, base: str) -> DataFrame:
    """Stored price keys held by two or more rows, with their distinct closes."""
    return quality.repeated_keys(read_table(spark, base, "stock_prices"), ["symbol", "trade_date"], "close")


def check_unique_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Stored forecast keys held by two or more rows."""
    return quality.repeated_keys(read_table(spark, base, "forecasts"), ["symbol", "ts", "model_name"])


def test_stock_analytics(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """The indicator table's data tests: four not-NULL checks and key uniqueness."""
    return quality.indicator_tests(indicator_rows(spark, base, run_ts)).drop("_total")


def quality_gate(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS) -> DataFrame:
    """One verdict row: may forecasting run after the indicator tests?"""
    return quality.quality_gate(quality.indicator_tests(indicator_rows(spark, base, run_ts)))


def ohlc_violations(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars whose prices break open-high-low-close order or are not positive."""
    return quality.ohlc_violations(read_table(spark, base, "stock_prices"))


def series_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of two or more weekdays without a stored close, per ticker."""
    return quality.series_gaps(read_table(spark, base, "stock_prices"))


def stale_symbols(spark: SparkSession, base: str, as_of: dt.date = STALE_AS_OF, max_days: int = STALE_DAYS) -> DataFrame:
    """Watched tickers whose latest stored close is old or missing."""
    watch = wl.watched(read_table(spark, base, "symbol_lists"))
    prices = read_table(spark, base, "stock_prices").select("symbol", "trade_date", "close")
    return quality.stale_symbols(prices, watch, as_of, max_days)


def final_key_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the actuals-plus-forecast table sharing (symbol, ts, source)."""
    rows = final_rows(spark, base)
    return rows.groupBy("symbol", "ts", "source").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("model_name").alias("models"),
    ).where(F.col("copies") > 1)
