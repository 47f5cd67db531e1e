"""The whole daily run as one job, with a report of what each stage did.

Load new deliveries into the price table, record the history, rebuild and test
the indicators, forecast the watched tickers when the tests pass, and rebuild
the actuals-plus-forecast table. Every stage reads what the previous stage
wrote, so each stage's lineage is cut at a written table and a lost executor
only repeats the current stage. The tables under ``root`` last from run to run:
batches taken once are not cleaned again, and a run without new batches leaves
the prices and the history as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import forecast as fc
from barframe.operators import indicators as ind
from barframe.operators import quality
from barframe.operators import watchlists as wl
from barframe.operators.history import snapshot
from barframe.operators.merge import dedupe_stored, upsert
from barframe.operators.shaping import sort_series
from barframe.plans.defaults import HORIZON_DAYS, LOAD_RUN_TS, LOOKBACK_DAYS, TREND_MODEL
from barframe.plans.forecasting import FORECAST_KEY, open_forecasts
from barframe.plans.history import record_history
from barframe.plans.loads import load_new
from barframe.schemas import FORECASTS, INDICATORS, PRICES_WITH_FORECAST, STOCK_PRICES, STOCK_SNAPSHOT
from barframe.session import run_folder
from barframe.sources import read_table
from barframe.sources.store import (
    create_if_absent,
    is_complete,
    overwrite_parts,
    read_back,
    read_partitioned,
    replace_table,
    stage,
)

DONE, SKIPPED, EMPTY = "DONE", "SKIPPED", "EMPTY"
REPORT = "step int, stage string, rows long, status string"


def run_day(spark: SparkSession, base: str, run_ts: dt.datetime, days: int, horizon: int, root: str) -> list[tuple]:
    """Run every stage; a row for each with its number, name, rows and status.

    The forecast and the reporting table are skipped, and stay as they were,
    unless the indicator tests pass and a watched ticker can be fitted.
    """
    report = []

    def done(stage_name: str, rows: int | None, status: str = DONE) -> None:
        report.append((len(report) + 1, stage_name, rows, status))

    loaded = load_new(spark, base, run_ts, f"{root}/stock_prices", kinds=("long",))
    prices = loaded.table if loaded else read_partitioned(spark, f"{root}/stock_prices", STOCK_PRICES)
    done("load", loaded.total_rows if loaded else prices.count(), DONE if loaded and loaded.rows_loaded else EMPTY)

    history = f"{root}/stock_snapshot"
    current = dedupe_stored(prices, cluster_by=None)
    first = snapshot(read_table(spark, base, "stock_snapshot"), current, run_ts)
    if not create_if_absent(spark, history, first, "trade_date") and loaded:
        record_history(spark, history, current, run_ts, f"{root}/staging")
    done("snapshot", read_partitioned(spark, history, STOCK_SNAPSHOT).count())

    replace_table(sort_series(ind.indicators(prices, run_ts), within_partitions=True), f"{root}/stock_analytics")
    indicators = read_back(spark, f"{root}/stock_analytics", INDICATORS)
    done("indicators", indicators.count())
    gate = quality.quality_gate(quality.indicator_tests(indicators)).first()
    done("tests", gate.failed_checks, gate.verdict)

    model = None
    if gate.verdict == quality.PASS:
        watch = wl.watched(read_table(spark, base, "symbol_lists"))
        model = stage(fc.fit_trend(fc.training_rows(prices, watch, run_ts.date(), days)), f"{root}/model")
    if model is None or model.isEmpty():
        done("forecast", None, SKIPPED)
        done("report_table", None, SKIPPED)
        return report
    stored = open_forecasts(spark, base, f"{root}/forecasts")
    predicted = fc.forecast_trend(model, horizon, TREND_MODEL, run_ts)
    overwrite_parts(upsert(stored, predicted, FORECAST_KEY), f"{root}/forecasts")
    done("forecast", predicted.count())

    forecasts = read_back(spark, f"{root}/forecasts", FORECASTS)
    replace_table(fc.with_forecast(prices, forecasts, watch, run_ts), f"{root}/prices_with_forecast")
    done("report_table", read_back(spark, f"{root}/prices_with_forecast", PRICES_WITH_FORECAST).count())
    return report


def daily_chain(
    spark: SparkSession,
    base: str,
    run_ts: dt.datetime = LOAD_RUN_TS,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    root: str | None = None,
) -> DataFrame:
    """Run every daily stage and return the actuals-plus-forecast table; it is empty until a run has built it."""
    root = root or run_folder(spark, "daily")
    run_day(spark, base, run_ts, days, horizon, root)
    if not is_complete(spark, f"{root}/prices_with_forecast"):
        return spark.createDataFrame([], PRICES_WITH_FORECAST)
    return read_back(spark, f"{root}/prices_with_forecast", PRICES_WITH_FORECAST)


def daily_run_report(
    spark: SparkSession,
    base: str,
    run_ts: dt.datetime = LOAD_RUN_TS,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    root: str | None = None,
) -> DataFrame:
    """Run every daily stage and return one row for each: its rows, and whether it was done, skipped or found nothing."""
    return spark.createDataFrame(run_day(spark, base, run_ts, days, horizon, root or run_folder(spark, "daily")), REPORT)
