"""The model over all tickers, and the choice between models, on a few made-up rows."""

import datetime as dt
import random

from barframe.operators import forecast as fc
from barframe.operators.history import snapshot, versions_from_deliveries
from barframe.plans import forecasting
from barframe.schemas import STOCK_PRICES, STOCK_SNAPSHOT

D = dt.date
LOAD = dt.datetime(2025, 1, 1)


def test_next_close_model_learns_and_is_replaced(spark, tmp_path):
    """Prices that swing back to their average are forecast better than by no change."""
    draw = random.Random(2)
    rows = []
    for symbol, level in (("AAA", 10.0), ("BBB", 5000.0)):
        off = 0.0
        for k in range(500):
            off = 0.6 * off + draw.gauss(0, 0.01)
            rows.append((D(2023, 6, 1) + dt.timedelta(days=k), symbol, None, None, None, level * (1 + off), None, 1, LOAD))
    rows += [(D(2024, 10, 9), "ODD", None, None, None, close, None, 1, LOAD) for close in (0.0, None)]
    spark.createDataFrame(rows, STOCK_PRICES).write.parquet(f"{tmp_path}/stock_prices.parquet")
    model = str(tmp_path / "model")
    run = lambda split: forecasting.forecast_from_indicators(spark, str(tmp_path), split, model).collect()
    found = run(D(2024, 7, 1))
    assert len(found) == 2 * (500 - (D(2024, 7, 1) - D(2023, 6, 1)).days - 1)
    error = lambda of: sum(abs(of(r) - r.next_close) / r.close for r in found)
    assert error(lambda r: r.predicted_close) < 0.95 * error(lambda r: r.close)
    first = spark.read.parquet(model).collect()
    assert run(D(2023, 1, 1)) == []  # nothing to learn from
    assert len(first) == 4 and spark.read.parquet(model).count() == 0


def test_rolling_trends_equal_single_fits(spark):
    draw = random.Random(3)
    rows = [(s, D(2024, 1, 1) + dt.timedelta(days=draw.randrange(400)), 100 + 10 * draw.random()) for s in "ABC" for _ in range(90)]
    rows += [("ONE", D(2024, 6, 3), 5.0)] * 2
    prices = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    runs = forecasting.weekly_runs(D(2024, 5, 3), D(2025, 1, 31))
    found = {(r.symbol, r.run): r for r in fc.rolling_trends(prices, runs, 60).collect()}
    expected = 0
    for run in runs[::6]:
        for r in fc.fit_trend(prices.where((prices.trade_date >= run - dt.timedelta(days=60)) & (prices.trade_date < run))).collect():
            got, expected = found[r.symbol, run], expected + 1
            assert (got.n_points, got.last_date) == (r.n_points, r.last_date)
            assert abs(got.slope - r.slope) < 1e-8 and abs(got.intercept - r.intercept) < 1e-7
    assert expected == sum(run in runs[::6] for _, run in found)


def test_best_model_by_common_days(spark):
    made = lambda model, day, value, age=0: ("AAA", D(2025, 1, day), model, dt.datetime(2025, 1, 1 + age), value)
    forecasts = [made("a", 1, 10.0), made("a", 2, 50.0), made("b", 1, 11.0), made("b", 3, 0.0)]  # only day 1 is common
    forecasts += [("TIE", D(2025, 1, 1), m, LOAD, 9.0) for m in "yx"]
    forecasts += [("NEW", D(2025, 1, 1), m, dt.datetime(2025, 1, k), 9.0) for k, m in ((1, "a"), (2, "b"))]  # no closes yet
    actuals = [("AAA", D(2025, 1, d), 10.2) for d in (1, 2, 3)] + [("TIE", D(2025, 1, 1), 8.0), ("NEW", D(2025, 1, 1), None)]
    found = fc.best_models(
        spark.createDataFrame(forecasts, "symbol string, ts date, model_name string, trained_at timestamp_ntz, predicted_close double"),
        spark.createDataFrame(actuals, "symbol string, ts date, close double"),
    )
    assert dict(map(tuple, found.collect())) == {"AAA": "a", "TIE": "x", "NEW": "b"}


def test_versions_equal_a_snapshot_after_each_delivery(spark):
    """Includes a return to earlier values, a NULL close of volume, and two batches fetched at once."""
    closes = {1: (10.0, 5), 2: (10.0, 5), 3: (11.0, 5), 4: (10.0, 5), 5: (10.0, None), 6: (10.0, None), 7: (12.0, 1)}
    fetched = lambda b: dt.datetime(2025, 1, min(b, 6))
    columns = "batch_id long, fetched_at timestamp_ntz, symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume long"
    bars = [(b, fetched(b), "AAA", D(2025, 1, 1), None, None, None, c, float(b), v) for b, (c, v) in closes.items()]
    history = spark.createDataFrame([], STOCK_SNAPSHOT)
    for b in (1, 2, 3, 4, 5, 7):
        source = [(D(2025, 1, 1), "AAA", None, None, None, closes[b][0], float(b), closes[b][1], fetched(b))]
        history = spark.createDataFrame(snapshot(history, spark.createDataFrame(source, STOCK_PRICES), fetched(b)).collect(), STOCK_SNAPSHOT)
    found = versions_from_deliveries(spark.createDataFrame(bars, columns)).select(*history.columns)
    plain = lambda df: sorted(map(str, df.drop("scd_id").collect()))
    assert plain(found) == plain(history) and found.count() == 5
