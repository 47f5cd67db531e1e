"""Forecast jobs: training data, fits, forecasts, merges and the reporting table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.operators import forecast as fc
from barframe.operators import regression
from barframe.operators import watchlists as wl
from barframe.operators.indicators import indicators
from barframe.operators.joins import restrict
from barframe.operators.merge import dedupe_stored, latest_per_key, upsert
from barframe.operators.shaping import lookback
from barframe.plans.defaults import (
    BACKTEST_FIRST_CUTOFF,
    BACKTEST_LAST_CUTOFF,
    CATCH_UP_FIRST,
    CATCH_UP_LAST,
    COVERAGE_AS_OF,
    FORECAST_AS_OF,
    FORECAST_RUN_TS,
    HOLT_MODEL,
    HORIZON_DAYS,
    INDICATOR_MODEL_SPLIT,
    LOOKBACK_DAYS,
    TREND_MODEL,
)
from barframe.plans.loads import ingest_quote_feed
from barframe.schemas import FORECASTS, PRICES_WITH_FORECAST
from barframe.session import run_folder
from barframe.sources import read_table
from barframe.sources.store import finish_overwrites, is_ready, mark_ready, overwrite_parts, read_back, replace_table, stage

FORECAST_KEY = ["symbol", "ts", "model_name"]


def _watch(spark, base):
    return wl.watched(read_table(spark, base, "symbol_lists"))


def _training(spark, base, as_of, days):
    prices = read_table(spark, base, "stock_prices").select("symbol", "trade_date", "close")
    return fc.training_rows(prices, _watch(spark, base), as_of, days)


def lookback_window(spark: SparkSession, base: str, as_of: dt.date = FORECAST_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stored prices on or after ``as_of - days``, unchanged (no upper bound)."""
    return lookback(read_table(spark, base, "stock_prices"), as_of, days)


def restrict_to_watchlist(spark: SparkSession, base: str) -> DataFrame:
    """Stored prices of watched tickers only."""
    return restrict(read_table(spark, base, "stock_prices"), _watch(spark, base))


def training_set(spark: SparkSession, base: str, as_of: dt.date = FORECAST_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Watched tickers' closes within the lookback, as (series, ts, close)."""
    return fc.training_set(_training(spark, base, as_of, days))


def fit_series_trend(spark: SparkSession, base: str, as_of: dt.date = FORECAST_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One least-squares trend per watched ticker with two or more training dates."""
    return fc.fit_trend(_training(spark, base, as_of, days))


def forecast_trend(
    spark: SparkSession,
    base: str,
    as_of: dt.date = FORECAST_AS_OF,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    run_ts: dt.datetime = FORECAST_RUN_TS,
) -> DataFrame:
    """Trend forecasts for ``horizon`` calendar days after each fitted ticker's last date."""
    return fc.forecast_trend(fit_series_trend(spark, base, as_of, days), horizon, TREND_MODEL, run_ts)


def forecast_fit_status(spark: SparkSession, base: str, as_of: dt.date = FORECAST_AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per watched ticker: FITTED, SKIPPED (one date) or NO_DATA."""
    return fc.fit_status(_training(spark, base, as_of, days), _watch(spark, base))


def forecast_holt(
    spark: SparkSession,
    base: str,
    as_of: dt.date = FORECAST_AS_OF,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    run_ts: dt.datetime = FORECAST_RUN_TS,
) -> DataFrame:
    """Damped-trend exponential smoothing forecasts per watched ticker."""
    return fc.forecast_holt(_training(spark, base, as_of, days), horizon, HOLT_MODEL, run_ts)


def upsert_forecasts(spark: SparkSession, base: str, run_ts: dt.datetime = FORECAST_RUN_TS) -> DataFrame:
    """The stored forecasts after merging the trend forecasts on (symbol, ts, model_name)."""
    new = forecast_trend(spark, base, run_ts=run_ts)
    return upsert(read_table(spark, base, "forecasts"), new, FORECAST_KEY)


def open_forecasts(spark: SparkSession, base: str, target: str) -> DataFrame:
    """The lasting forecast table at ``target``: created from the stored forecasts once, repaired after a stopped run."""
    if is_ready(spark, target):
        finish_overwrites(spark, target)
    else:
        replace_table(read_table(spark, base, "forecasts"), target)
        mark_ready(spark, target)
    return read_back(spark, target, FORECASTS)


def train_and_forecast(
    spark: SparkSession,
    base: str,
    as_of: dt.date = FORECAST_AS_OF,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    run_ts: dt.datetime = FORECAST_RUN_TS,
    target: str | None = None,
) -> DataFrame:
    """The forecast job: training set, one model for all watched tickers, forecast, merge.

    Skips the run when the training set is empty and the merge when the
    forecast is empty. The fitted model (one parameter row per ticker) replaces
    the previous one, and forecasts are made from the written model, so the
    emptiness checks and the merge never refit. The table at ``target`` starts
    with the stored forecasts; later runs merge into what it holds, so a shorter
    horizon keeps an earlier run's further days. Returns the whole table.
    """
    work = run_folder(spark, "forecast")
    target = target or f"{work}/forecasts"
    open_forecasts(spark, base, target)
    rows = _training(spark, base, as_of, days)
    if rows.isEmpty():
        return read_back(spark, target, FORECASTS)
    model = stage(fc.fit_trend(rows), f"{target.rstrip('/')}_model")
    predicted = fc.forecast_trend(model, horizon, TREND_MODEL, run_ts)
    if not predicted.isEmpty():
        merged = upsert(read_back(spark, target, FORECASTS), predicted, FORECAST_KEY)
        overwrite_parts(merged, target)
    return read_back(spark, target, FORECASTS)


def final_rows(spark: SparkSession, base: str, run_ts: dt.datetime = FORECAST_RUN_TS) -> DataFrame:
    """Watched actuals plus watched stored forecasts, as a lazy plan."""
    prices = read_table(spark, base, "stock_prices")
    return fc.with_forecast(prices, read_table(spark, base, "forecasts"), _watch(spark, base), run_ts)


def build_final_price_forecast(
    spark: SparkSession, base: str, run_ts: dt.datetime = FORECAST_RUN_TS, target: str | None = None
) -> DataFrame:
    """Empty and refill the reporting table with actuals and forecasts of watched tickers, in one write."""
    target = target or f"{run_folder(spark, 'report')}/prices_with_forecast"
    replace_table(final_rows(spark, base, run_ts), target)
    return read_back(spark, target, PRICES_WITH_FORECAST)


def _actual_closes(spark, base):
    prices = read_table(spark, base, "stock_prices").select("symbol", "trade_date", "close", "load_ts")
    return dedupe_stored(prices, require="close", cluster_by=None).select("symbol", "trade_date", "close")


def forecast_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    """Stored forecasts scored against the actual closes that later arrived."""
    return fc.score_forecasts(read_table(spark, base, "forecasts"), _actual_closes(spark, base))


def forecast_backtest(
    spark: SparkSession,
    base: str,
    first_cutoff: dt.date = BACKTEST_FIRST_CUTOFF,
    last_cutoff: dt.date = BACKTEST_LAST_CUTOFF,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Rolling-origin backtest of the trend forecast at month-end cutoffs, watched tickers only."""
    actuals = restrict(_actual_closes(spark, base), _watch(spark, base))
    return fc.backtest_trend(actuals, fc.month_ends(first_cutoff, last_cutoff), days, horizon)


def forecast_coverage(spark: SparkSession, base: str, as_of: dt.date = COVERAGE_AS_OF) -> DataFrame:
    """Watched tickers with no stored forecast from ``as_of`` onward."""
    return fc.coverage_gaps(read_table(spark, base, "forecasts"), _watch(spark, base), as_of)


def forecast_model_backtest(
    spark: SparkSession,
    base: str,
    first_cutoff: dt.date = BACKTEST_FIRST_CUTOFF,
    last_cutoff: dt.date = BACKTEST_LAST_CUTOFF,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Both forecast methods backtested on the same month-end cutoffs, per watched ticker.

    One row per (symbol, cutoff, model_name) with a fit: n_compared and mae, so
    the straight-line trend and the damped-trend model can be compared on equal
    terms before choosing the production model.
    """
    actuals = restrict(_actual_closes(spark, base), _watch(spark, base))
    cutoffs = fc.month_ends(first_cutoff, last_cutoff)
    trend = fc.backtest_trend(actuals, cutoffs, days, horizon).withColumn("model_name", F.lit(TREND_MODEL))
    holt = fc.backtest_holt(actuals, cutoffs, days, horizon).withColumn("model_name", F.lit(HOLT_MODEL))
    return trend.unionByName(holt).select("symbol", "cutoff", "model_name", "n_compared", "mae")


def forecast_from_indicators(
    spark: SparkSession, base: str, split: dt.date = INDICATOR_MODEL_SPLIT, target: str | None = None
) -> DataFrame:
    """Learn one model over all tickers from the indicator rows before ``split``; forecast each later row's next close.

    The weights are stored at ``target`` and replace those of the previous run.
    """
    target = target or f"{run_folder(spark, 'indicator-model')}/next_move_model"
    prices = read_table(spark, base, "stock_prices")
    rows = regression.with_next_close(indicators(prices, FORECAST_RUN_TS))
    weights = regression.fit_next_move(rows.where(F.col("next_date") < F.lit(split)))
    replace_table(spark.createDataFrame(list((weights or {}).items()), "feature string, weight double"), target)
    unseen = rows.where(F.col("trade_date") >= F.lit(split)) if weights else rows.limit(0)
    return unseen.select("symbol", "trade_date", "close", "next_close", regression.predict_next_close(weights or {}).alias("predicted_close"))


def weekly_runs(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(weeks=k) for k in range((last - first).days // 7 + 1)]


def catch_up_forecasts(
    spark: SparkSession,
    base: str,
    first: dt.date = CATCH_UP_FIRST,
    last: dt.date = CATCH_UP_LAST,
    days: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
    target: str | None = None,
    prices: DataFrame | None = None,
) -> DataFrame:
    """Make up for missed weekly runs from ``first`` to ``last``; returns the lasting forecast table.

    Equals running :func:`train_and_forecast` once for each week, oldest first,
    on the newly loaded ``prices`` (by default those of a full load), each run
    seeing only closes before its date. All fits take one scan, and of several
    runs' forecasts for a day the last one is merged, so the table is written
    once. The model table keeps the last run's fit. Repeating it changes nothing.
    """
    target = target or f"{run_folder(spark, 'catch-up')}/forecasts"
    stored = open_forecasts(spark, base, target)
    prices = ingest_quote_feed(spark, base) if prices is None else prices
    runs = weekly_runs(first, last)
    rows = fc.training_rows(prices.select("symbol", "trade_date", "close"), _watch(spark, base), first, days)
    fits = stage(fc.rolling_trends(rows, runs, days), f"{run_folder(spark, 'catch-up')}/fits")
    newest = fits.agg(F.max("run")).first()[0]
    if newest is None:
        return stored
    replace_table(fits.where(F.col("run") == F.lit(newest)).drop("run"), f"{target.rstrip('/')}_model")
    step = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    made = fits.select("symbol", "run", "slope", "intercept", "last_date", step).groupBy("symbol", F.date_add("last_date", F.col("h")).alias("ts")).agg(
        F.max(F.struct("run", (F.col("intercept") + F.col("slope") * F.col("h")).alias("predicted_close"))).alias("last")
    )
    trained = (F.col("last.run").cast("timestamp_ntz") + F.expr("INTERVAL 7 HOURS"))
    source = made.select(
        "symbol", "ts", "last.predicted_close", F.lit(TREND_MODEL).alias("model_name"),
        trained.alias("trained_at"), F.lit(horizon).cast("int").alias("horizon_d"), trained.alias("load_ts"),
    )
    overwrite_parts(upsert(stored, source, FORECAST_KEY), target)
    return read_back(spark, target, FORECASTS)


def publish_best_forecasts(
    spark: SparkSession, base: str, run_ts: dt.datetime = FORECAST_RUN_TS, target: str | None = None
) -> DataFrame:
    """Rebuild the reporting table with one actual row and one forecast for each watched ticker and day.

    The forecasts are those of the model that has forecast the ticker best so far.
    """
    target = target or f"{run_folder(spark, 'report')}/best_forecasts"
    watch = _watch(spark, base)
    prices = restrict(read_table(spark, base, "stock_prices").select("symbol", "trade_date", "close", "load_ts"), watch)
    # A copy with a close beats one without, whatever their age.
    best = F.max(F.when(F.col("close").isNotNull(), F.struct("load_ts", "close"))).alias("best")
    actuals = prices.groupBy("symbol", F.col("trade_date").alias("ts")).agg(best).select("symbol", "ts", F.col("best.close").alias("close"))
    stored = restrict(read_table(spark, base, "forecasts"), watch)
    forecasts = latest_per_key(stored, FORECAST_KEY, ["trained_at", "predicted_close"], ["trained_at", "predicted_close"])
    chosen = forecasts.join(fc.best_models(forecasts, actuals), ["symbol", "model_name"], "left_semi")
    run = F.lit(run_ts).cast("timestamp_ntz").alias("load_ts")
    rows = actuals.select("symbol", "ts", "close", F.lit("ACTUAL").alias("source"), F.lit(None).cast("string").alias("model_name"), run)
    rows = rows.unionByName(
        chosen.select("symbol", "ts", F.col("predicted_close").alias("close"), F.lit("FORECAST").alias("source"), "model_name", run)
    )
    replace_table(rows, target)
    return read_back(spark, target, PRICES_WITH_FORECAST)


def forecast_skill(spark: SparkSession, base: str, prices: DataFrame | None = None) -> DataFrame:
    """Do the stored forecasts beat repeating the last close? Error of each model by days ahead, beside that of the last close.

    ``prices`` are those that have arrived since, by default those of a full load.
    """
    prices = ingest_quote_feed(spark, base) if prices is None else prices
    closes = dedupe_stored(prices.select("symbol", "trade_date", "close", "load_ts"), require="close", cluster_by=None)
    stored = read_table(spark, base, "forecasts")
    forecasts = latest_per_key(stored, FORECAST_KEY, ["trained_at", "predicted_close"], ["trained_at", "predicted_close"])
    return fc.skill_by_lead(forecasts, closes.select("symbol", "trade_date", "close"))
