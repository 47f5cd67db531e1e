"""Physical plans: one exchange for the indicators, pushed filters, no Python in JVM-only jobs."""

import datetime as dt
import os

from barframe.operators import clean
from barframe.operators import indicators as ind
from barframe.plans import analytics
from barframe.plans.loads import latest_deliveries
from barframe.sources import read_table

RUN = dt.datetime(2026, 1, 1, 7, 0, 0)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_indicators_one_exchange_pruned_scan(spark, data_root):
    df = ind.indicators(read_table(spark, _folder(data_root), "stock_prices"), RUN)
    plan = _plan(df)
    assert plan.count("Exchange") == 1
    assert "Window" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(close)]" in plan
    assert "ReadSchema: struct<trade_date:date,symbol:string,close:double,load_ts:timestamp_ntz>" in plan


def test_slice_pushes_ticker_filter_below_windows(spark, data_root):
    df = analytics.slice_series(spark, _folder(data_root), ["IDXA"], dt.date(2024, 7, 1), dt.date(2024, 9, 30))
    plan = _plan(df)
    scan = plan[plan.index("FileScan") :]
    assert "EqualTo(symbol,IDXA)" in scan or "In(symbol" in scan


def test_load_combines_before_shuffle(spark, data_root):
    feed = read_table(spark, _folder(data_root), "quote_feed")
    bars = clean.with_batch_order(clean.clean_feed(feed), feed)
    plan = _plan(latest_deliveries(bars, RUN))
    assert "partial_max" in plan
    assert not any(node in plan for node in PYTHON_NODES)
