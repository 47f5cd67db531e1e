import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barframe.operators import quality
from barframe.operators import indicators as ind
from barframe.schemas import STOCK_PRICES

D = dt.date
RUN = dt.datetime(2026, 1, 1, 7, 0, 0)
LOAD = dt.datetime(2025, 1, 1)


def _table(spark, closes):
    rows = [(D(2025, 1, 1 + i), "AAA", None, None, None, c, c, 1, LOAD) for i, c in enumerate(closes)]
    return ind.indicators(spark.createDataFrame(rows, STOCK_PRICES), RUN)


def _checks(df):
    tests = quality.indicator_tests(df)
    got = {(r.check_name, r.check_column): (r.failures, r.status) for r in tests.collect()}
    return got, quality.quality_gate(tests).collect()[0]


def test_checks_pass_fail_and_empty(spark):
    table = _table(spark, [10.0, 12.0, 11.0, None, 14.0, 13.0])
    got, gate = _checks(table)
    assert all(status == "PASS" for _, status in got.values()) and len(got) == 5
    assert (gate.rows, gate.failed_checks, gate.verdict) == (5, 0, "PASS")

    one_null = table.withColumn("rsi_14", F.when(F.col("trade_date") == D(2025, 1, 2), None).otherwise(F.col("rsi_14")))
    got, gate = _checks(one_null)
    assert got[("not_null", "rsi_14")] == (1, "FAIL") and gate.verdict == "FAIL"

    repeated = table.unionByName(table.where(F.col("trade_date") == D(2025, 1, 1)))
    got, gate = _checks(repeated)
    assert got[("unique", "symbol,trade_date")] == (1, "FAIL") and gate.verdict == "FAIL"

    got, gate = _checks(table.limit(0))
    assert all(status == "PASS" for _, status in got.values())
    assert (gate.rows, gate.verdict) == (0, "STOP_EMPTY")


def test_weekdays_between_matches_calendar(spark):
    pairs = [(D(2025, 1, 1) + dt.timedelta(days=a), D(2025, 1, 1) + dt.timedelta(days=a + b)) for a in range(7) for b in range(1, 30)]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(quality.weekdays_between(F.col("s"), F.col("e"))).collect()]
    expected = [sum(1 for k in range(1, (e - s).days) if (s + dt.timedelta(days=k)).weekday() < 5) for s, e in pairs]
    assert got == expected


def test_ohlc_rules_in_order(spark):
    rows = [
        ("A", -1.0, 5.0, 1.0, 2.0, 2.0, 10),
        ("B", 3.0, 2.0, 1.0, 2.5, 2.5, 10),
        ("C", 3.0, 5.0, 4.0, 3.5, 3.5, 10),
        ("D", 3.0, 5.0, 1.0, 2.0, 2.0, -5),
        ("E", None, None, None, None, None, None),
        ("F", 3.0, 5.0, 1.0, 2.0, 2.0, 10),
        ("G", None, None, None, None, None, -5),
    ]
    data = [(D(2025, 1, 2), s, o, h, lo, c, a, v, LOAD) for s, o, h, lo, c, a, v in rows]
    out = {r.symbol: r.rule for r in quality.ohlc_violations(spark.createDataFrame(data, STOCK_PRICES)).collect()}
    assert out == {"A": "NON_POSITIVE", "B": "HIGH_TOO_LOW", "C": "LOW_TOO_HIGH", "D": "NEGATIVE_VOLUME", "G": "NEGATIVE_VOLUME"}


def test_series_gaps_and_stale(spark):
    dates = [D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 6), D(2025, 1, 10), D(2025, 1, 13), D(2025, 1, 20)]
    data = [(d, "AAA", None, None, None, 1.0, 1.0, 1, LOAD) for d in dates]
    prices = spark.createDataFrame(data, STOCK_PRICES)
    gaps = [(r.gap_start, r.gap_end, r.missing_weekdays) for r in quality.series_gaps(prices).orderBy("gap_start").collect()]
    assert gaps == [(D(2025, 1, 6), D(2025, 1, 10), 3), (D(2025, 1, 13), D(2025, 1, 20), 4)]
    watch = spark.createDataFrame([("AAA",), ("ZZZ",)], "symbol string")
    stale = {r.symbol: r.days_stale for r in quality.stale_symbols(prices, watch, D(2025, 2, 1)).collect()}
    assert stale == {"AAA": 12, "ZZZ": None}
