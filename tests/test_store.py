"""Tables survive a run that stops while it overwrites them, and their files are sorted."""

import datetime as dt
import glob
import shutil

import pyarrow.parquet as pq
import pytest

from barframe.plans import forecasting
from barframe.schemas import FORECASTS, QUOTE_FEED, STOCK_PRICES, SYMBOL_LISTS
from barframe.sources import store
from barframe.streaming.ingest import StreamPaths, ingest_stream, streamed_prices

D = dt.date
LOAD = dt.datetime(2025, 1, 1)


class Stopped(RuntimeError):
    pass


def stop_in_mid_overwrite(monkeypatch, table):
    """The next overwrite removes what it is about to replace and then stops, as a lost driver would leave it."""

    def put(staged, path, partition_by):
        for part in glob.glob(f"{table}/month=*") or [table]:
            shutil.rmtree(part)
        raise Stopped

    monkeypatch.setattr(store, "_put", put)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_forecasts_survive_a_stopped_run(spark, tmp_path, monkeypatch):
    prices = [(D(2024, 12, d), "AAA", None, None, None, float(d), None, 1, LOAD) for d in range(2, 6)]
    old = [("OLD", D(2024, 1, 1), 1.0, "trend_v1", LOAD, 14, LOAD)]
    for name, rows, schema in (
        ("stock_prices", prices, STOCK_PRICES),
        ("forecasts", old, FORECASTS),
        ("symbol_lists", [(1, "f", "forecast", "AAA", LOAD)], SYMBOL_LISTS),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    table = str(tmp_path / "lasting")
    run = lambda as_of, horizon: forecasting.train_and_forecast(
        spark, str(tmp_path), as_of=as_of, horizon=horizon, run_ts=dt.datetime.combine(as_of, dt.time(7)), target=table
    )
    before = rows_of(run(D(2025, 1, 1), 20))
    assert len(before) == 21
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_in_mid_overwrite(patch, table)
        run(D(2025, 1, 2), 3)
    after = run(D(2025, 1, 2), 3).collect()
    assert len(after) == 21
    assert sorted(r.horizon_d for r in after) == [3] * 3 + [14] + [20] * 17


def test_stream_survives_a_stopped_overwrite(spark, tmp_path, monkeypatch):
    line = lambda batch, day, close: (batch, 1, 1, dt.datetime(2025, 3, batch), "AAA", f"2025-02-{day:02d}", None, None, None, close, None, 1.0)
    stored = spark.createDataFrame([(D(2025, 2, 1), "ZZZ", None, None, None, 5.0, 5.0, 5, LOAD)], STOCK_PRICES)
    landing, paths = tmp_path / "landing", StreamPaths(str(tmp_path / "tables"))
    run = lambda: ingest_stream(spark, str(landing), stored, paths, LOAD)

    spark.createDataFrame([line(1, 3, 1.0)], QUOTE_FEED).coalesce(1).write.parquet(str(landing))
    run()
    spark.createDataFrame([line(2, 3, 2.0), line(2, 4, 3.0)], QUOTE_FEED).coalesce(1).write.mode("append").parquet(str(landing))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        stop_in_mid_overwrite(patch, paths.prices)
        run()
    run()
    assert sorted((r.symbol, r.trade_date.day, r.close) for r in streamed_prices(spark, paths).collect()) == [
        ("AAA", 3, 2.0), ("AAA", 4, 3.0), ("ZZZ", 1, 5.0),
    ]


def test_month_files_are_sorted_by_ticker_and_day(spark, tmp_path):
    rows = [(D(2024, m, d), s, None, None, None, 1.0, None, 1, LOAD) for d in (3, 1, 2) for s in "CAB" for m in (2, 1)]
    table, prices = str(tmp_path / "prices"), spark.createDataFrame(rows, STOCK_PRICES).repartition(4)
    store.create_if_absent(spark, table, prices, "trade_date")
    store.overwrite_months(table, prices.where("month(trade_date) = 2"), "trade_date")
    files = glob.glob(f"{table}/month=*/*.parquet")
    assert {f.split("/")[-2] for f in files} == {"month=2024-01-01", "month=2024-02-01"}
    for name in files:
        found = pq.ParquetFile(name).read(["symbol", "trade_date"]).to_pylist()
        assert found == sorted(found, key=lambda r: (r["symbol"], r["trade_date"]))
