"""Whole jobs over a folder of tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barframe.plans import daily, loads
from barframe.schemas import FORECASTS, QUOTE_FEED, STOCK_PRICES, STOCK_SNAPSHOT, SYMBOL_LISTS

D = dt.date
RUN = dt.datetime(2025, 3, 10, 7, 0, 0)


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple(str(x) for x in r))


def test_loads_repeat_to_the_same_table(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for job in [loads.ingest_quote_feed, loads.load_latest_batch, loads.ingest_wide_batches]:
        target = str(tmp_path / job.__name__)
        first = _sorted(job(spark, base, target=target))
        again = _sorted(job(spark, base, target=target))
        assert first == again, job.__name__


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def _tables(spark, folder, bad_close=False):
    """Made-up market: two tickers trending up, one delivery batch correcting and extending them."""
    start = D(2025, 1, 1)
    load = dt.datetime(2025, 2, 1)
    prices, history = [], []
    for k in range(40):
        day = start + dt.timedelta(days=k)
        for sym, base in [("AAA", 10.0), ("BBB", 50.0)]:
            close = base + 0.5 * k
            prices.append((day, sym, close, close, close, close, close, 1000 + k, load))
            history.append((day, sym, close, close, close, close, close, 1000 + k, load, f"{sym}{k}", load, load, None))
    fetched = dt.datetime(2025, 3, 9, 18, 0)
    feed = []
    for seq, k in enumerate(range(38, 45), start=1):
        day = start + dt.timedelta(days=k)
        close = 10.0 + 0.5 * k + (0.25 if k == 38 else 0.0)
        feed.append((7, seq, 1, fetched, " aaa ", f"{day.isoformat()} 00:00:00-05:00", close, close, close, close, close, 2000.0))
    if bad_close:
        feed.append((7, 99, 1, fetched, "AAA", "2025-02-20", 1.0, 1.0, 1.0, float("nan"), 1.0, 1.0))
    lists = [(1, "main", "forecast", '["aaa", "BBB"]', dt.datetime(2025, 1, 1)), (2, "feed", "ingest", "AAA", dt.datetime(2025, 1, 1))]
    _write(spark, folder, "stock_prices", prices, STOCK_PRICES)
    _write(spark, folder, "stock_snapshot", history, STOCK_SNAPSHOT)
    _write(spark, folder, "quote_feed", feed, QUOTE_FEED)
    _write(spark, folder, "forecasts", [], FORECASTS)
    _write(spark, folder, "symbol_lists", lists, SYMBOL_LISTS)


def test_daily_chain_end_to_end(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    _tables(spark, folder)
    root = str(tmp_path / "run")
    final = daily.daily_chain(spark, folder, run_ts=RUN, days=30, horizon=5, root=root)

    actual = final.where(F.col("source") == "ACTUAL")
    forecast = final.where(F.col("source") == "FORECAST")
    assert actual.count() == 80 + 5  # stored rows plus the five new AAA days
    assert forecast.count() == 10  # two tickers, five days each
    assert {r.model_name for r in forecast.collect()} == {"trend_v1"}
    aaa_last = max(r.ts for r in actual.where("symbol = 'AAA'").collect())
    assert aaa_last == D(2025, 2, 14)
    first_fc = forecast.where("symbol = 'AAA'").orderBy("ts").first()
    assert first_fc.ts == D(2025, 2, 15)

    history = spark.read.parquet(os.path.join(root, "stock_snapshot"))
    closed = history.where(F.col("valid_to").isNotNull()).orderBy("trade_date").collect()
    # Day 38 changed close and volume, day 39 only volume; both close at the run.
    assert [(r.symbol, r.trade_date, r.valid_to) for r in closed] == [("AAA", D(2025, 2, 8), RUN), ("AAA", D(2025, 2, 9), RUN)]
    assert history.where(F.col("valid_to").isNull()).count() == 85
    indicators = spark.read.parquet(os.path.join(root, "stock_analytics"))
    assert indicators.count() == 85 and indicators.where("rsi_14 IS NULL OR ma_20 IS NULL").count() == 0


def test_daily_chain_skips_forecasting_when_gate_stops(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    stored_fc = [("AAA", D(2025, 1, 5), 9.0, "fast_auto", dt.datetime(2025, 1, 1), 7, dt.datetime(2025, 1, 1))]
    _write(spark, folder, "stock_prices", [], STOCK_PRICES)
    _write(spark, folder, "stock_snapshot", [], STOCK_SNAPSHOT)
    _write(spark, folder, "quote_feed", [], QUOTE_FEED)
    _write(spark, folder, "forecasts", stored_fc, FORECASTS)
    _write(spark, folder, "symbol_lists", [(1, "main", "forecast", "AAA", dt.datetime(2025, 1, 1))], SYMBOL_LISTS)
    final = daily.daily_chain(spark, folder, run_ts=RUN, root=str(tmp_path / "run"))
    assert final.collect() == [] and final.columns[0] == "symbol"  # the reporting table was never built
    assert not os.path.exists(tmp_path / "run" / "forecasts")


def test_daily_report_and_a_second_run(spark, tmp_path, monkeypatch):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "run")
    os.makedirs(folder)
    _tables(spark, folder)
    run = lambda ts: [tuple(r) for r in daily.daily_run_report(spark, folder, ts, 30, 5, root).collect()]
    first = run(RUN)
    assert [r[:2] for r in first] == list(enumerate(["load", "snapshot", "indicators", "tests", "forecast", "report_table"], 1))
    assert [r[2:] for r in first] == [(85, "DONE"), (87, "DONE"), (85, "DONE"), (0, "PASS"), (10, "DONE"), (95, "DONE")]
    # New tables are written once, with this run's rows in them: nothing was overwritten from a staged copy.
    assert not [name for name in os.listdir(root) if name.endswith(".pending") and name.startswith("stock_")]

    # No new batch: neither prices nor history are written.
    files = lambda: {n: sorted(os.listdir(os.path.join(root, n, m))) for n in ("stock_prices", "stock_snapshot") for m in os.listdir(os.path.join(root, n)) if "=" in m}
    before = files()
    again = run(RUN + dt.timedelta(days=1))
    assert files() == before
    assert [r[3] for r in again] == ["EMPTY", "DONE", "DONE", "PASS", "DONE", "DONE"]

    # A failed test blocks forecasting; its tables stay as they were.
    report = sorted(os.listdir(os.path.join(root, "prices_with_forecast")))
    real = daily.ind.indicators
    monkeypatch.setattr(daily.ind, "indicators", lambda prices, ts: real(prices, ts).withColumn("rsi_14", F.lit(None).cast("double")))
    failed = run(RUN + dt.timedelta(days=2))
    assert [r[2:] for r in failed[3:]] == [(1, "FAIL"), (None, "SKIPPED"), (None, "SKIPPED")]
    assert sorted(os.listdir(os.path.join(root, "prices_with_forecast"))) == report


def test_recurring_load_takes_each_batch_once(spark, data_root, tmp_path, monkeypatch):
    base, target = os.path.join(data_root, "sf0.001"), str(tmp_path / "prices")
    first = loads.load_new(spark, base, dt.datetime(2025, 6, 1), target, before=dt.datetime(2025, 6, 1))
    rows = sorted(map(str, first.table.collect()))
    assert loads.load_new(spark, base, dt.datetime(2025, 6, 1), target, before=dt.datetime(2025, 6, 1)) is None
    second = loads.load_new(spark, base, dt.datetime(2025, 7, 1), target, before=dt.datetime(2025, 7, 1))
    assert second.rows_loaded > 0
    taken = spark.read.parquet(f"{target}_batches")
    assert taken.count() == taken.select("kind", "batch_id").distinct().count()
    assert {r.loaded_at.month for r in taken.select("loaded_at").distinct().collect()} == {6, 7}
    assert [r.rows_loaded for r in loads.past_loads(spark, target).orderBy("loaded_at").collect()] == [first.rows_loaded, second.rows_loaded]
    assert sorted(map(str, second.table.collect())) != rows


def test_named_table_keeps_nothing_old(spark, tmp_path):
    day = "2025-12-31"
    line = lambda symbol: (1, 1, 1, dt.datetime(2025, 12, 31), symbol, day, None, None, None, 2.0, None, 1.0)
    for name, tickers in (("some", "AAA"), ("none", "[]")):
        os.makedirs(tmp_path / name)
        _write(spark, str(tmp_path / name), "quote_feed", [line("aaa "), line("BBB")], QUOTE_FEED)
        _write(spark, str(tmp_path / name), "symbol_lists", [(1, "l", "ingest", tickers, RUN)], SYMBOL_LISTS)
    load = lambda name: loads.reload_price_table(spark, str(tmp_path / name), table="trial.prices")
    assert [(r.symbol, r.adj_close) for r in load("some").collect()] == [("AAA", 2.0)]
    assert load("none").collect() == [] and spark.table("trial.prices").count() == 0


def test_replace_keeps_only_the_load(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    feed = loads.read_landed(spark, loads.table_path(base, "quote_feed"))
    bars = loads.clean.clean_feed_ordered(feed)
    result = loads.load_into_prices(spark, base, bars, RUN, str(tmp_path / "p"), replace=True)
    keys = bars.select("symbol", "trade_date").distinct().count()
    assert result.total_rows == keys == result.table.count()
    assert result.rows_loaded == bars.count()
