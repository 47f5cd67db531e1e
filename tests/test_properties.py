"""Properties checked on generated inputs (few examples each: every example runs Spark jobs)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barframe.operators import forecast as fc
from barframe.operators import history
from barframe.operators import indicators as ind
from barframe.operators.merge import upsert
from barframe.schemas import STOCK_PRICES, STOCK_SNAPSHOT

RUN = dt.datetime(2026, 1, 1, 7, 0, 0)
LOAD = dt.datetime(2025, 1, 1)
START = dt.date(2025, 1, 1)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

closes = st.lists(
    st.one_of(st.none(), st.floats(min_value=0.01, max_value=1000, allow_nan=False)), min_size=1, max_size=40
)


def _prices(spark, series):
    rows = []
    for sym, values in series.items():
        for i, c in enumerate(values):
            rows.append((START + dt.timedelta(days=i), sym, None, None, None, c, c, None if c is None else int(c), LOAD))
    return spark.createDataFrame(rows, STOCK_PRICES)


def _key(r):
    return tuple(str(x) for x in r)


@SETTINGS
@given(a=closes, b=closes)
def test_rsi_bounded_and_order_free(spark, a, b):
    prices = _prices(spark, {"AAA": a, "BBB": b})
    one = ind.indicators(prices, RUN)
    rows = one.collect()
    assert len(rows) == sum(c is not None for c in a + b)
    assert all(0 <= r.rsi_14 <= 100 and r.ma_20 is not None for r in rows)
    shuffled = ind.indicators(prices.repartition(3).orderBy(F.rand(1)), RUN)
    assert sorted(rows, key=_key) == sorted(shuffled.collect(), key=_key)


@SETTINGS
@given(first=closes, second=closes)
def test_upsert_and_snapshot_repeat_to_the_same(spark, first, second):
    b1 = _prices(spark, {"AAA": first})
    b2 = _prices(spark, {"AAA": second}).withColumn("load_ts", F.lit(RUN).cast("timestamp_ntz"))
    merged = upsert(b1, b2, ["symbol", "trade_date"])
    again = upsert(merged, b2, ["symbol", "trade_date"])
    assert sorted(merged.collect(), key=_key) == sorted(again.collect(), key=_key)
    assert merged.count() == max(len(first), len(second))

    empty = spark.createDataFrame([], STOCK_SNAPSHOT)
    h1 = history.snapshot(empty, b1, LOAD)
    h2 = history.snapshot(h1, merged, RUN)
    h3 = history.snapshot(h2, merged, RUN)
    assert sorted(h2.collect(), key=_key) == sorted(h3.collect(), key=_key)
    open_per_key = h2.where(F.col("valid_to").isNull()).groupBy("trade_date").count().collect()
    assert all(r["count"] == 1 for r in open_per_key)
    assert len(open_per_key) == merged.count()


@SETTINGS
@given(values=st.lists(st.floats(min_value=1, max_value=500, allow_nan=False), min_size=0, max_size=30), horizon=st.integers(1, 20))
def test_each_fitted_series_gets_horizon_rows(spark, values, horizon):
    rows = [("AAA", START + dt.timedelta(days=2 * i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    model = fc.fit_trend(df)
    out = fc.forecast_trend(model, horizon, "trend_v1", RUN).collect()
    assert len(out) == (horizon if len(values) >= 2 else 0)
    assert all(r.horizon_d == horizon for r in out)
