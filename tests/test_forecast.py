import datetime as dt

import numpy as np
import pytest

from barframe.operators import forecast as fc
from barframe.schemas import FORECASTS, STOCK_PRICES

D = dt.date
AS_OF = D(2025, 1, 11)
RUN = dt.datetime(2025, 1, 11, 7, 0, 0)
LOAD = dt.datetime(2025, 1, 10)


def _prices(spark, extra=()):
    rows = [(D(2025, 1, 1 + i), "LIN", 100.0 + 2 * i) for i in range(10)]
    rows += [(D(2024, 12, 31), "LIN", 999.0)]
    rows += [(D(2025, 1, 2), "GAP", 10.0), (D(2025, 1, 3), "GAP", 11.0), (D(2025, 1, 6), "GAP", 14.0)]
    rows += [(D(2025, 1, 10), "ONE", 7.0), (D(2024, 6, 3), "OLD", 5.0)]
    rows += list(extra)
    data = [(d, s, None, None, None, c, c, 1, LOAD) for d, s, c in rows]
    return spark.createDataFrame(data, STOCK_PRICES)


def _watch(spark):
    return spark.createDataFrame([("LIN",), ("GAP",), ("ONE",), ("OLD",)], "symbol string")


def test_trend_forecast_hand_worked(spark):
    rows = fc.training_rows(_prices(spark), _watch(spark), AS_OF, days=10)
    model = fc.fit_trend(rows)
    out = {(r.symbol, r.ts): r for r in fc.forecast_trend(model, 3, "trend_v1", RUN).collect()}
    assert len(out) == 6
    for h, value in enumerate([120.0, 122.0, 124.0], start=1):
        assert out[("LIN", D(2025, 1, 10 + h))].predicted_close == pytest.approx(value)
    for h, value in enumerate([15.0, 16.0, 17.0], start=1):
        assert out[("GAP", D(2025, 1, 6 + h))].predicted_close == pytest.approx(value)
    assert all(r.horizon_d == 3 and r.trained_at == RUN and r.load_ts == RUN for r in out.values())

    status = {r.symbol: (r.points, r.status) for r in fc.fit_status(rows, _watch(spark)).collect()}
    assert status == {"LIN": (10, "FITTED"), "GAP": (3, "FITTED"), "ONE": (1, "SKIPPED"), "OLD": (0, "NO_DATA")}


def test_union_keeps_actuals_and_forecasts(spark):
    rows = fc.training_rows(_prices(spark), _watch(spark), AS_OF, days=10)
    predicted = fc.forecast_trend(fc.fit_trend(rows), 3, "trend_v1", RUN)
    stored = spark.createDataFrame([], FORECASTS).unionByName(predicted)
    assert fc.with_forecast(_prices(spark), stored, _watch(spark), RUN).count() == 22
    more = _prices(spark, [(D(2025, 1, 11), "LIN", 120.0)])
    assert fc.with_forecast(more, stored, _watch(spark), RUN).count() == 23


def test_trend_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    days = sorted(rng.choice(200, size=40, replace=False))
    closes = [50 + 0.3 * d + rng.normal() for d in days]
    rows = [(D(2024, 1, 1) + dt.timedelta(days=int(d)), "AAA", float(c)) for d, c in zip(days, closes)]
    rows.append((rows[5][0], "AAA", 70.0))  # a stored duplicate counts as its own point
    data = [(d, s, None, None, None, c, c, 1, LOAD) for d, s, c in rows]
    df = spark.createDataFrame(data, STOCK_PRICES).select("symbol", "trade_date", "close")
    fit = fc.fit_trend(df).collect()[0]
    last = max(r[0] for r in rows)
    x = np.array([(r[0] - last).days for r in rows], dtype=float)
    y = np.array([r[2] for r in rows])
    slope, intercept = np.polyfit(x, y, 1)
    assert fit.slope == pytest.approx(slope, rel=1e-9)
    assert fit.intercept == pytest.approx(intercept, rel=1e-9)
    assert fit.n_points == len(rows) and fit.last_date == last


def test_backtest_matches_python(spark):
    closes = {D(2024, 1, 1) + dt.timedelta(days=i): 100.0 + (i % 11) for i in range(0, 120, 2)}
    data = [("AAA", d, c) for d, c in closes.items()]
    actuals = spark.createDataFrame(data, "symbol string, trade_date date, close double")
    cutoffs = fc.month_ends(D(2024, 2, 1), D(2024, 4, 30))
    out = {r.cutoff: r for r in fc.backtest_trend(actuals, cutoffs, days=40, horizon=5).collect()}
    for cut in cutoffs:
        train = [(d, c) for d, c in closes.items() if cut - dt.timedelta(days=40) <= d <= cut]
        last = max(d for d, _ in train)
        slope, intercept = np.polyfit([(d - last).days for d, _ in train], [c for _, c in train], 1)
        errs = [abs(intercept + slope * h - closes[last + dt.timedelta(days=h)]) for h in range(1, 6) if last + dt.timedelta(days=h) in closes]
        assert out[cut].n_compared == len(errs)
        assert out[cut].mae == pytest.approx(np.mean(errs) if errs else None)


def test_holt_beats_naive_on_held_out_trend(spark):
    rng = np.random.default_rng(11)
    n, horizon = 160, 14
    y = 100 + 0.5 * np.arange(n) + rng.normal(scale=0.8, size=n)
    start = D(2024, 1, 1)
    rows = [(start + dt.timedelta(days=i), "TRD", float(v)) for i, v in enumerate(y[: n - horizon])]
    df = spark.createDataFrame(rows, "trade_date date, symbol string, close double")
    out = sorted(fc.forecast_holt(df, horizon, "holt_damped", RUN).collect(), key=lambda r: r.ts)
    assert len(out) == horizon and all(r.horizon_d == horizon for r in out)
    assert out[0].ts == start + dt.timedelta(days=n - horizon)
    held = y[n - horizon :]
    holt_mae = np.mean(np.abs(np.array([r.predicted_close for r in out]) - held))
    naive_mae = np.mean(np.abs(y[n - horizon - 1] - held))
    assert holt_mae < naive_mae


def test_holt_skips_single_point_series(spark):
    rows = [(D(2025, 1, 1), "ONE", 5.0), (D(2025, 1, 1), "TWO", 5.0), (D(2025, 1, 2), "TWO", 6.0)]
    df = spark.createDataFrame(rows, "trade_date date, symbol string, close double")
    out = fc.forecast_holt(df, 4, "holt_damped", RUN).collect()
    assert {r.symbol for r in out} == {"TWO"} and len(out) == 4


def test_horizon_must_be_positive(spark):
    model = spark.createDataFrame([("A", 1.0, 1.0, D(2025, 1, 1))], "symbol string, slope double, intercept double, last_date date")
    with pytest.raises(ValueError):
        fc.forecast_trend(model, 0, "trend_v1", RUN)


def _holt_scalar(y, horizon, alphas, betas, phis):
    """Reference: the same grid search, one parameter set at a time."""
    best = None
    for a in alphas:
        for b in betas:
            for p in phis:
                level, trend, sse = y[0], y[1] - y[0], 0.0
                for value in y[1:]:
                    pred = level + p * trend
                    sse += (value - pred) ** 2
                    new_level = a * value + (1 - a) * pred
                    trend = b * (new_level - level) + (1 - b) * p * trend
                    level = new_level
                if best is None or sse < best[0]:
                    best = (sse, level, trend, p)
    _, level, trend, p = best
    return [level + sum(p**k for k in range(1, h + 1)) * trend for h in range(1, horizon + 1)]


def test_vectorised_holt_matches_scalar_search():
    rng = np.random.default_rng(2)
    y = 50 + np.cumsum(rng.normal(size=60))
    got = fc.holt_damped(y, 7)
    want = _holt_scalar(list(y), 7, fc._ALPHAS, fc._BETAS, fc._PHIS)
    assert list(got) == pytest.approx(want, rel=1e-12)


def test_holt_backtest_matches_python(spark):
    closes = {D(2024, 1, 1) + dt.timedelta(days=i): 100.0 + (i % 9) + 0.1 * i for i in range(0, 90)}
    actuals = spark.createDataFrame([("AAA", d, c) for d, c in closes.items()], "symbol string, trade_date date, close double")
    cutoffs = fc.month_ends(D(2024, 2, 1), D(2024, 3, 31))
    out = {r.cutoff: r for r in fc.backtest_holt(actuals, cutoffs, days=30, horizon=5).collect()}
    for cut in cutoffs:
        train = sorted((d, c) for d, c in closes.items() if cut - dt.timedelta(days=30) <= d <= cut)
        preds = fc.holt_damped(np.array([c for _, c in train]), 5)
        last = train[-1][0]
        errs = [abs(p - closes[last + dt.timedelta(days=h)]) for h, p in enumerate(preds, start=1) if last + dt.timedelta(days=h) in closes]
        assert out[cut].n_compared == len(errs)
        assert out[cut].mae == (pytest.approx(np.mean(errs)) if errs else None)
