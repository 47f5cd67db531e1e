"""Per-series forecasting of daily closes.

``trend`` fits an ordinary least-squares line per ticker with built-in
aggregates, so the fit of any number of series is one grouped aggregation
(combined map-side) and the forecast a narrow ``explode``. ``holt`` fits a
damped-trend exponential smoothing model per ticker in pandas
(``applyInPandas``); each group is one ticker's lookback window, whose size is
bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from barframe.operators.joins import restrict
from barframe.operators.shaping import lookback

# The per-group Python functions below run on executors; shipping this module by
# value lets them run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FITTED = "FITTED"
SKIPPED = "SKIPPED"
NO_DATA = "NO_DATA"


def training_rows(prices: DataFrame, watchlist: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Stored rows of watched tickers with a close, on or after ``as_of - days`` (no upper bound).

    Stored duplicates are kept; a ticker named by several lists never repeats rows.
    """
    rows = lookback(prices.where(F.col("close").isNotNull()), as_of, days)
    return restrict(rows, watchlist).select("symbol", "trade_date", "close")


def training_set(rows: DataFrame) -> DataFrame:
    """Training rows in the forecaster's shape: ``(series, ts, close)``, ts at midnight."""
    return rows.select(
        F.col("symbol").alias("series"),
        F.col("trade_date").cast("timestamp_ntz").alias("ts"),
        "close",
    )


def fit_trend(rows: DataFrame, key: str = "symbol") -> DataFrame:
    """Least-squares line per series over ``(trade_date, close)``.

    x is days from the series' last date, so the intercept is the fitted value
    at that date and the slope is per day. Computed from day numbers in one
    aggregate: slope is ``regr_slope`` and the intercept at the last date is
    ``avg(y) + slope * (max(x) - avg(x))``. A series needs two distinct dates.
    Output: key, slope, intercept, n_points, last_date.
    """
    day = F.datediff(F.col("trade_date"), F.lit(dt.date(1970, 1, 1))).cast("double")
    stats = rows.groupBy(key).agg(
        F.regr_slope(F.col("close"), day).alias("slope"),
        F.avg("close").alias("_my"),
        F.avg(day).alias("_mx"),
        F.max(day).alias("_xmax"),
        F.count(F.lit(1)).alias("n_points"),
        F.min("trade_date").alias("_first"),
        F.max("trade_date").alias("last_date"),
    )
    fitted = stats.where(F.col("_first") < F.col("last_date"))
    intercept = F.col("_my") + F.col("slope") * (F.col("_xmax") - F.col("_mx"))
    return fitted.select(key, "slope", intercept.alias("intercept"), F.col("n_points").cast("bigint"), "last_date")


def fit_status(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched ticker: training rows and whether it can be fitted."""
    per = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("trade_date").alias("_dates"),
    )
    out = watchlist.select("symbol").distinct().join(per, "symbol", "left")
    status = F.when(F.col("_dates") >= 2, F.lit(FITTED)).when(F.col("_dates") == 1, F.lit(SKIPPED)).otherwise(F.lit(NO_DATA))
    return out.select("symbol", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), status.alias("status"))


def forecast_trend(model: DataFrame, horizon: int, model_name: str, run_ts: dt.datetime) -> DataFrame:
    """``horizon`` calendar days after each series' last date: ``intercept + slope * h``.

    ``horizon_d`` is the requested horizon on every row; ``trained_at`` and
    ``load_ts`` are ``run_ts``.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    run = F.lit(run_ts).cast("timestamp_ntz")
    steps = model.select("symbol", "slope", "intercept", "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        "symbol",
        F.date_add("last_date", F.col("h")).alias("ts"),
        (F.col("intercept") + F.col("slope") * F.col("h")).alias("predicted_close"),
        F.lit(model_name).alias("model_name"),
        run.alias("trained_at"),
        F.lit(horizon).cast("int").alias("horizon_d"),
        run.alias("load_ts"),
    )


# Damped-trend smoothing: grid of smoothing and damping parameters searched per series.
_ALPHAS = np.array([0.1, 0.2, 0.3, 0.5, 0.7, 0.9])
_BETAS = np.array([0.01, 0.05, 0.1, 0.2, 0.3])
_PHIS = np.array([0.8, 0.9, 0.95, 0.98])


def _grid():
    a, b, p = np.meshgrid(_ALPHAS, _BETAS, _PHIS, indexing="ij")
    return a.ravel(), b.ravel(), p.ravel()


def holt_damped(y: np.ndarray, horizon: int):
    """Fit damped-trend smoothing (Gardner and McKenzie) by grid search; return ``horizon`` forecasts.

    Every parameter set of the grid is run at once as a vector, so the loop is
    over observations only. The set with the smallest one-step-ahead squared
    error wins.
    """
    alpha, beta, phi = _grid()
    level = np.full(alpha.shape, y[0], dtype=float)
    trend = np.full(alpha.shape, (y[1] - y[0]) if len(y) > 1 else 0.0, dtype=float)
    sse = np.zeros(alpha.shape)
    for value in y[1:]:
        pred = level + phi * trend
        sse += (value - pred) ** 2
        new_level = alpha * value + (1 - alpha) * pred
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        level = new_level
    k = int(np.argmin(sse))
    damp = np.cumsum(phi[k] ** np.arange(1, horizon + 1))
    return level[k] + damp * trend[k]


HOLT_OUTPUT = StructType(
    [
        StructField("symbol", StringType()),
        StructField("ts", DateType()),
        StructField("predicted_close", DoubleType()),
        StructField("n_points", LongType()),
    ]
)


def forecast_holt(rows: DataFrame, horizon: int, model_name: str, run_ts: dt.datetime) -> DataFrame:
    """Damped-trend forecasts per ticker, ``horizon`` calendar days after its last date.

    Observations are taken as evenly spaced trading rows; a key stored twice
    is averaged into one observation. Series with fewer than two distinct dates
    are skipped.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    daily = rows.groupBy("symbol", "trade_date").agg(F.avg("close").alias("close"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        if len(pdf) < 2:
            return pd.DataFrame(
                {
                    "symbol": pd.Series([], dtype=object),
                    "ts": pd.Series([], dtype=object),
                    "predicted_close": pd.Series([], dtype=float),
                    "n_points": pd.Series([], dtype="int64"),
                }
            )
        y = pdf["close"].to_numpy(dtype=float)
        preds = holt_damped(y, horizon)
        last = pd.Timestamp(pdf["trade_date"].iloc[-1])
        days = [(last + pd.Timedelta(days=h)).date() for h in range(1, horizon + 1)]
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].iloc[0],
                "ts": days,
                "predicted_close": preds,
                "n_points": len(pdf),
            }
        )

    out = daily.groupBy("symbol").applyInPandas(fit, HOLT_OUTPUT)
    run = F.lit(run_ts).cast("timestamp_ntz")
    return out.select(
        "symbol",
        "ts",
        "predicted_close",
        F.lit(model_name).alias("model_name"),
        run.alias("trained_at"),
        F.lit(horizon).cast("int").alias("horizon_d"),
        run.alias("load_ts"),
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last calendar day of each month from ``first``'s month to ``last``'s."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def backtest_trend(actuals: DataFrame, cutoffs: list[dt.date], days: int = 365, horizon: int = 14) -> DataFrame:
    """Rolling-origin backtest of the trend forecast.

    ``actuals``: one close per (symbol, trade_date). Each row joins the
    training windows ``[cutoff - days, cutoff]`` that contain it (an
    ``explode`` over the few cutoffs in range, not a join with every cutoff),
    one trend is fitted per (symbol, cutoff), its forecast for ``h = 1..horizon``
    days after the last training date is compared with the actual closes that
    exist on those dates. Output: symbol, cutoff, n_compared, mae.
    """
    windows = _cutoff_windows(actuals, cutoffs, days)
    fits = fit_trend(windows.withColumn("_series", F.struct("symbol", "cutoff")), key="_series")
    steps = fits.select(
        F.col("_series.symbol").alias("symbol"),
        F.col("_series.cutoff").alias("cutoff"),
        "slope",
        "intercept",
        "last_date",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    ).select(
        "symbol",
        "cutoff",
        F.date_add("last_date", F.col("h")).alias("trade_date"),
        (F.col("intercept") + F.col("slope") * F.col("h")).alias("predicted"),
    )
    compared = steps.join(actuals.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], "left")
    err = F.abs(F.col("predicted") - F.col("close"))
    return compared.groupBy("symbol", "cutoff").agg(
        F.count("close").alias("n_compared"),
        F.avg(err).alias("mae"),
    )


def _cutoff_windows(actuals: DataFrame, cutoffs: list[dt.date], days: int) -> DataFrame:
    """Each actual row once per cutoff whose training window ``[cutoff - days, cutoff]`` holds it."""
    cut = F.array(*[F.lit(c) for c in cutoffs])
    d = F.col("trade_date")
    in_range = F.filter(cut, lambda c: (c >= d) & (c <= F.date_add(d, days)))
    return actuals.select("symbol", "trade_date", "close", F.explode(in_range).alias("cutoff"))


BACKTEST_STEPS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("cutoff", DateType()),
        StructField("trade_date", DateType()),
        StructField("predicted", DoubleType()),
    ]
)


def backtest_holt(actuals: DataFrame, cutoffs: list[dt.date], days: int = 365, horizon: int = 14) -> DataFrame:
    """Rolling-origin backtest of the damped-trend model, shaped like :func:`backtest_trend`.

    One ``applyInPandas`` group per (symbol, cutoff): a training window of at
    most ``days`` calendar days, so groups stay small however many rows a
    ticker has overall.
    """
    windows = _cutoff_windows(actuals, cutoffs, days)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        daily = pdf.groupby("trade_date", as_index=False)["close"].mean().sort_values("trade_date")
        if len(daily) < 2:
            return pd.DataFrame({"symbol": pd.Series([], dtype=object), "cutoff": pd.Series([], dtype=object),
                                 "trade_date": pd.Series([], dtype=object), "predicted": pd.Series([], dtype=float)})
        preds = holt_damped(daily["close"].to_numpy(dtype=float), horizon)
        last = pd.Timestamp(daily["trade_date"].iloc[-1])
        return pd.DataFrame(
            {
                "symbol": pdf["symbol"].iloc[0],
                "cutoff": pdf["cutoff"].iloc[0],
                "trade_date": [(last + pd.Timedelta(days=h)).date() for h in range(1, horizon + 1)],
                "predicted": preds,
            }
        )

    steps = windows.groupBy("symbol", "cutoff").applyInPandas(fit, BACKTEST_STEPS)
    compared = steps.join(actuals.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], "left")
    err = F.abs(F.col("predicted") - F.col("close"))
    return compared.groupBy("symbol", "cutoff").agg(F.count("close").alias("n_compared"), F.avg(err).alias("mae"))


def score_forecasts(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per (symbol, model_name): forecasts paired with the actual close of their day, MAE and MAPE."""
    a = actuals.select("symbol", F.col("trade_date").alias("ts"), "close")
    pairs = forecasts.join(a, ["symbol", "ts"])
    err = F.abs(F.col("predicted_close") - F.col("close"))
    pct = F.when(F.col("close") != 0, err / F.abs(F.col("close")))
    return pairs.groupBy("symbol", "model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        F.avg(pct).alias("mape"),
    )


def coverage_gaps(forecasts: DataFrame, watchlist: DataFrame, as_of: dt.date) -> DataFrame:
    """Watched tickers with no stored forecast dated ``as_of`` or later, and their last forecast day."""
    per = forecasts.groupBy("symbol").agg(
        F.max("ts").alias("last_forecast_ts"),
        F.max(F.col("ts") >= F.lit(as_of)).alias("_covered"),
    )
    out = watchlist.select("symbol").distinct().join(per, "symbol", "left")
    return out.where(F.coalesce("_covered", F.lit(False)) == F.lit(False)).select("symbol", "last_forecast_ts")


def with_forecast(prices: DataFrame, forecasts: DataFrame, watchlist: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Every watched actual (source ACTUAL) plus every stored forecast of a watched ticker (FORECAST).

    A bag union: a day can hold an actual and forecasts.
    """
    run = F.lit(run_ts).cast("timestamp_ntz")
    actual = restrict(prices, watchlist).select(
        "symbol",
        F.col("trade_date").alias("ts"),
        "close",
        F.lit("ACTUAL").alias("source"),
        F.lit(None).cast("string").alias("model_name"),
        run.alias("load_ts"),
    )
    predicted = restrict(forecasts, watchlist).select(
        "symbol",
        "ts",
        F.col("predicted_close").alias("close"),
        F.lit("FORECAST").alias("source"),
        "model_name",
        run.alias("load_ts"),
    )
    return actual.unionByName(predicted)


def rolling_trends(rows: DataFrame, runs: list[dt.date], days: int = 365) -> DataFrame:
    """The trend of every ticker at each run date, fitted on ``[run - days, run)``: one scan for any number of runs.

    Least squares needs only a few sums. They are added up per trading day, and
    a running total along each ticker's days is read off where a run's window
    begins and where it ends; the difference is the window's sums. Output as of
    :func:`fit_trend`, with ``run``; windows of fewer than two dates are left out.
    """
    origin = runs[len(runs) // 2]
    x, y = F.datediff("trade_date", F.lit(origin)).cast("double"), F.col("close")
    products = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
    daily = rows.groupBy("symbol", F.col("trade_date").alias("day")).agg(*(F.sum(v).alias(c) for c, v in products.items()))
    daily = daily.select("symbol", "day", F.lit(None).cast("date").alias("run"), F.lit(0).alias("side"), *products, F.lit(1).alias("dates"))
    ends = [F.struct(F.lit(at).alias("day"), F.lit(run).alias("run"), F.lit(side).alias("side"))
            for run in runs for at, side in ((run - dt.timedelta(days=days), -1), (run, 1))]
    marks = rows.select("symbol").distinct().select("symbol", F.inline(F.array(*ends)))
    marks = marks.select("symbol", "day", "run", "side", *(F.lit(0.0).alias(c) for c in products), F.lit(0).alias("dates"))
    # A mark stands before the rows of its own day, so both ends are open to the left and closed to the right.
    before = Window.partitionBy("symbol").orderBy("day", (F.col("side") == 0).cast("int")).rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.unionByName(marks).select(
        "symbol",
        "run",
        "side",
        *(F.sum(c).over(before).alias(c) for c in [*products, "dates"]),
        F.max(F.when(F.col("side") == 0, F.col("day"))).over(before).alias("last_date"),
    )
    window = totals.where("side != 0").groupBy("symbol", "run").agg(
        *(F.sum(F.col(c) * F.col("side")).alias(c) for c in [*products, "dates"]), F.max("last_date").alias("last_date")
    )
    n = F.col("n")
    slope = (F.col("xy") - F.col("x") * F.col("y") / n) / (F.col("xx") - F.col("x") * F.col("x") / n)
    fitted = window.where(F.col("dates") >= 2).withColumn("slope", slope)
    last = F.datediff("last_date", F.lit(origin))
    intercept = F.col("y") / n + F.col("slope") * (last - F.col("x") / n)
    return fitted.select("symbol", "run", "slope", intercept.alias("intercept"), n.cast("bigint").alias("n_points"), "last_date")


def best_models(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """For each ticker the model to publish: the one that has forecast it best.

    Models compare on equal terms, by their mean error over the days that all of
    a ticker's models have forecast and that have a close since. Without such
    days the model trained last is taken. Ties go to the first name.
    ``forecasts`` has each (symbol, ts, model_name) once, ``actuals`` each
    (symbol, ts) with its close.
    """
    models = forecasts.groupBy("symbol", "model_name").agg(F.max("trained_at").alias("trained_at"))
    number = models.groupBy("symbol").agg(F.count(F.lit(1)).alias("models"))
    scored = forecasts.join(actuals.where(F.col("close").isNotNull()).select("symbol", "ts", "close"), ["symbol", "ts"])
    shared = scored.groupBy("symbol", "ts").agg(F.count(F.lit(1)).alias("have"))
    shared = shared.join(number, "symbol").where(F.col("have") == F.col("models")).select("symbol", "ts")
    error = F.round(F.avg(F.abs(F.col("predicted_close") - F.col("close"))), 6).alias("error")
    errors = scored.join(shared, ["symbol", "ts"], "left_semi").groupBy("symbol", "model_name").agg(error)
    rank = F.struct(
        F.coalesce("error", F.lit(0.0)).alias("error"),
        F.when(F.col("error").isNull(), -F.unix_micros(F.col("trained_at").cast("timestamp"))).alias("age"),
        "model_name",
    )
    # A ticker has an error for all of its models or for none, so the two never compare.
    return models.join(errors, ["symbol", "model_name"], "left").groupBy("symbol").agg(F.min(rank)["model_name"].alias("model_name"))


def skill_by_lead(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Per model and days ahead: mean relative error, that of the last close known on the run day, and the skill.

    ``forecasts`` has each (symbol, ts, model_name) once, ``closes`` each
    (symbol, trade_date). The last close is looked up by running along each
    ticker's closes and run days together, not by pairing them.
    """
    runs = forecasts.withColumn("run_day", F.to_date("trained_at")).where(F.col("ts") > F.col("run_day"))
    marks = runs.select("symbol", F.col("run_day").alias("day")).distinct().withColumn("close", F.lit(None).cast("double"))
    both = closes.select("symbol", F.col("trade_date").alias("day"), "close", F.lit(0).alias("mark")).unionByName(marks.withColumn("mark", F.lit(1)))
    known = F.last("close", ignorenulls=True).over(Window.partitionBy("symbol").orderBy("day", "mark"))
    naive = both.select("symbol", F.col("day").alias("run_day"), "mark", known.alias("naive")).where("mark = 1 and naive is not null").drop("mark")
    actual = closes.where(F.col("close") > 0).select("symbol", F.col("trade_date").alias("ts"), F.col("close").alias("actual"))
    rows = runs.join(naive, ["symbol", "run_day"]).join(actual, ["symbol", "ts"])
    off = lambda column: F.avg(F.abs(F.col(column) - F.col("actual")) / F.col("actual"))
    scores = rows.groupBy("model_name", F.datediff("ts", "run_day").alias("lead_d")).agg(
        F.count(F.lit(1)).alias("n"), off("predicted_close").alias("error"), off("naive").alias("naive_error")
    )
    return scores.withColumn("skill", 1 - F.col("error") / F.when(F.col("naive_error") != 0, F.col("naive_error")))
