import datetime as dt

from pyspark.sql import functions as F

from barframe.functions import normalize_symbol, parse_number, parse_trade_date, watchlist_items, whole_long


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_symbol(spark):
    got = _one(spark, [" aaa ", "\tbbb\n", "CcC", "   ", "", None], normalize_symbol)
    assert got == ["AAA", "BBB", "CCC", None, None, None]


def test_parse_trade_date_keeps_wall_clock(spark):
    values = [
        "2025-01-03 23:30:00-05:00",
        "2025-01-03T20:00:00-05:00",
        "2025-01-03",
        "2025-01-03 00:00:00-04:00",
        "2025-13-45",
        "0000-00-00",
        "not-a-date",
        "",
        "N/A",
        "2025",
        "2025-02-30",
        None,
    ]
    got = _one(spark, values, parse_trade_date)
    day = dt.date(2025, 1, 3)
    assert got == [day, day, day, day, None, None, None, None, None, None, None, None]


def test_parse_number_and_whole_volume(spark):
    values = ["1.5", "1e3", "NaN", "nan", "x", "-", "N/A", "#N/A", "", "null", "123400.0", "123400.5", " 12 ", "Infinity", None]
    got = _one(spark, values, parse_number)
    assert got == [1.5, 1000.0, None, None, None, None, None, None, None, None, 123400.0, 123400.5, 12.0, None, None]
    vol = _one(spark, values, lambda c: whole_long(parse_number(c)))
    assert vol == [None, 1000, None, None, None, None, None, None, None, None, 123400, None, 12, None, None]


def test_whole_long_rejects_nan_and_fractions(spark):
    got = _one(spark, [1.0, 2.5, float("nan"), None, 1e20], whole_long, "double")
    assert got == [1, None, None, None, None]


def test_watchlist_items(spark):
    values = ['["AAA","BBB"]', "AAA, bbb,,", '["aaa","AAA"]', "[]", "", None, '[" ccc ", "ddd"]']
    got = [sorted(x) for x in _one(spark, values, watchlist_items)]
    assert got == [["AAA", "BBB"], ["AAA", "BBB"], ["AAA"], [], [], [], ["CCC", "DDD"]]


def test_watchlist_json_amid_white_space_and_other_items(spark):
    from barframe.functions.watchlist import watchlist_items

    texts = ['\n["AAA","bbb"]\t', "\t[]", '["A", 1, {"k": 2}, null]', "[x, y"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(watchlist_items("t")).collect()
    assert [r[0] for r in rows] == [["AAA", "BBB"], [], ["A"], ["[X", "Y"]]
