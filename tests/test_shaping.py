import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barframe.operators import quality, shaping, wide
from barframe.schemas import STOCK_PRICES
from barframe.sources.store import ensure_table, read_back


def test_flatten_then_unpivot(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 1, 2), "2025-01-02", ("10", "9.5"), ("20", None))],
        "batch_id bigint, seq bigint, fetched_at timestamp_ntz, quote_ts string, "
        "AAA struct<Close:string, `Adj Close`:string>, BBB struct<Close:string, Adj_Close:string>",
    )
    flat = wide.flatten_columns(df)
    assert flat.columns == ["batch_id", "seq", "fetched_at", "quote_ts", "AAA_Close", "AAA_Adj Close", "BBB_Close", "BBB_Adj_Close"]
    rows = {r.symbol: r for r in wide.unpivot_quotes(flat).collect()}
    assert (rows["AAA"].close, rows["AAA"].adj_close) == ("10", "9.5")
    assert (rows["BBB"].close, rows["BBB"].adj_close) == ("20", None)


def test_bare_columns_only_for_one_ticker(spark):
    df = spark.createDataFrame(
        [(1, 1, dt.datetime(2025, 1, 2), "2025-01-02", "10", "11")],
        "batch_id bigint, seq bigint, fetched_at timestamp_ntz, quote_ts string, Close string, `Adj Close` string",
    )
    one = wide.unpivot_quotes(df, [" aaa "]).collect()
    assert [(r.symbol, r.close, r.adj_close) for r in one] == [("AAA", "10", "11")]
    two = wide.unpivot_quotes(df, ["AAA", "BBB"]).collect()
    assert all(r.close is None for r in two)


def test_lookback_conform_stamp_concat(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (dt.date(2025, 2, 1),)], "trade_date date")
    as_of = dt.date(2025, 1, 1)
    assert shaping.lookback(df, as_of, 365).count() == 2
    assert shaping.lookback(df, as_of, 365, end=as_of).count() == 1
    conformed = shaping.conform(df.withColumn("close", F.lit("12.5")), STOCK_PRICES)
    assert conformed.schema == STOCK_PRICES and conformed.first().close == 12.5
    stamped = shaping.stamp(conformed, dt.datetime(2026, 1, 1, 7))
    assert {r.load_ts for r in stamped.collect()} == {dt.datetime(2026, 1, 1, 7)}
    both = shaping.concat_quotes([df, df.withColumn("symbol", F.lit("A"))])
    assert both.count() == 6 and both.where("symbol IS NULL").count() == 3


def test_ensure_table_and_gate(spark, tmp_path):
    path = str(tmp_path / "prices")
    assert ensure_table(spark, path, STOCK_PRICES)
    assert not ensure_table(spark, path, STOCK_PRICES)
    assert read_back(spark, path, STOCK_PRICES).count() == 0
    ok = spark.createDataFrame([(5, 0, "PASS")], "rows bigint, failed_checks bigint, verdict string")
    assert quality.require_pass(ok) == "PASS"
    with pytest.raises(quality.QualityGateError):
        quality.require_pass(spark.createDataFrame([(0, 0, "STOP_EMPTY")], ok.schema))
    assert isinstance(STOCK_PRICES, StructType)


def test_command_line_finds_jobs():
    from barframe.plans import analytics
    from barframe.run import find_job

    assert find_job("rsi_zones") is analytics.rsi_zones
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("read_table")


def test_wide_files_with_different_tickers(spark, tmp_path):
    from barframe.sources.tables import read_wide

    for n, column in enumerate(("aa_close", "bb_close")):
        spark.createDataFrame([(n, "1.5")], f"batch_id long, {column} string").write.mode("append").parquet(str(tmp_path / "quote_wide.parquet"))
    assert {"aa_close", "bb_close"} <= set(read_wide(spark, str(tmp_path)).columns)


def test_replacing_a_partitioned_table_drops_its_other_partitions(spark, tmp_path):
    from barframe.sources.store import replace_table

    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string"), path, "part")
    replace_table(spark.createDataFrame([(3, "b")], "n int, part string"), path, "part")
    assert [tuple(r) for r in spark.read.parquet(path).select("n", "part").collect()] == [(3, "b")]
