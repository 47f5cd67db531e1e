import datetime as dt

import pytest
from pyspark.sql import functions as F

from barframe.operators import indicators as ind
from barframe.schemas import STOCK_PRICES

RUN = dt.datetime(2026, 1, 1, 7, 0, 0)
LOAD = dt.datetime(2025, 1, 1)


def _prices(spark, symbol, closes, start=dt.date(2025, 1, 1)):
    rows = [
        (start + dt.timedelta(days=i), symbol, None, None, None, c, c, 100, LOAD) for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, STOCK_PRICES)


def _series(spark, symbol, closes):
    out = ind.indicators(_prices(spark, symbol, closes), RUN).orderBy("trade_date").collect()
    return out


def test_hand_worked_with_null_close(spark):
    rows = _series(spark, "AAA", [10.0, 12.0, 11.0, None, 14.0, 13.0])
    assert [r.close for r in rows] == [10, 12, 11, 14, 13]
    assert [r.ma_20 for r in rows] == pytest.approx([10, 11, 11, 11.75, 12])
    assert [r.rsi_14 for r in rows] == pytest.approx([100, 100, 66.666667, 83.333333, 71.428571], abs=1e-6)
    assert all(r.price_momentum is None for r in rows)
    assert all(r.load_ts == RUN for r in rows)


def test_rising_falling_flat_and_frame_edge(spark):
    rising = _series(spark, "UP", [float(x) for x in range(1, 26)])
    assert all(r.rsi_14 == 100 for r in rising)
    assert [r.price_momentum for r in rising[:10]] == [None] * 10
    assert all(r.price_momentum == 10 for r in rising[10:])
    assert rising[19].ma_20 == pytest.approx(10.5)
    assert rising[20].ma_20 == pytest.approx(11.5)

    falling = _series(spark, "DOWN", [float(x) for x in range(25, 0, -1)])
    assert falling[0].rsi_14 == 100
    assert all(r.rsi_14 == 0 for r in falling[1:])

    flat = _series(spark, "FLAT", [5.0] * 30)
    assert all(r.rsi_14 == 100 for r in flat)

    edge = _series(spark, "EDGE", [20.0, 10.0] + [float(x) for x in range(11, 25)])
    assert edge[14].rsi_14 == pytest.approx(56.521739, abs=1e-6)
    assert edge[15].rsi_14 == 100


def test_duplicates_keep_latest_load_then_larger_close(spark):
    rows = [
        (dt.date(2025, 1, 1), "AAA", None, None, None, 10.0, 10.0, 1, LOAD),
        (dt.date(2025, 1, 1), "AAA", None, None, None, 11.0, 11.0, 1, LOAD + dt.timedelta(days=1)),
        (dt.date(2025, 1, 2), "AAA", None, None, None, 12.0, 12.0, 1, LOAD),
        (dt.date(2025, 1, 2), "AAA", None, None, None, 13.0, 13.0, 1, LOAD),
        (dt.date(2025, 1, 3), "AAA", None, None, None, 14.0, 14.0, 1, None),
        (dt.date(2025, 1, 3), "AAA", None, None, None, 9.0, 9.0, 1, LOAD),
    ]
    out = ind.indicators(spark.createDataFrame(rows, STOCK_PRICES), RUN).orderBy("trade_date").collect()
    assert [r.close for r in out] == [11.0, 13.0, 9.0]


def test_zones_round_before_comparing(spark):
    df = spark.createDataFrame([(70.1,), (29.9,), (70.0,), (30.0,), (70.0000000001,)], "rsi_14 double")
    got = [r[0] for r in df.select(ind.rsi_zone(F.col("rsi_14"))).collect()]
    assert got == ["OVERBOUGHT", "OVERSOLD", "NEUTRAL", "NEUTRAL", "NEUTRAL"]


def test_results_ignore_row_order_and_partitions(spark):
    prices = _prices(spark, "AAA", [float(x % 7) + 1 for x in range(60)]).unionByName(
        _prices(spark, "BBB", [float(x % 5) + 2 for x in range(60)])
    )
    a = sorted(ind.indicators(prices, RUN).collect(), key=lambda r: (r.symbol, r.trade_date))
    b = sorted(ind.indicators(prices.repartition(5).orderBy(F.rand(7)), RUN).collect(), key=lambda r: (r.symbol, r.trade_date))
    assert a == b
    assert all(0 <= r.rsi_14 <= 100 for r in a)


def test_episodes_and_crossovers(spark):
    closes = [10.0, 11.0, 12.0, 13.0, 12.0, 11.0, 10.0, 9.0, 10.0, 11.0]
    table = ind.indicators(_prices(spark, "AAA", closes), RUN)
    eps = ind.rsi_zone_episodes(table).orderBy("start_date").collect()
    zones = [ind_row.zone for ind_row in ind.rsi_zones(table).orderBy("trade_date").collect()]
    # Brute force: runs of equal non-neutral zones.
    runs, prev = [], None
    for z in zones:
        if z != prev:
            runs.append([z, 0])
        runs[-1][1] += 1
        prev = z
    expected = [(z, n) for z, n in runs if z != "NEUTRAL"]
    assert [(e.zone, e.rows) for e in eps] == expected
    cross = ind.ma_crossovers(table).collect()
    assert all(c.direction in ("UP", "DOWN") for c in cross)
