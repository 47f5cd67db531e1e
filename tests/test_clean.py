import datetime as dt

from pyspark.sql import functions as F

from barframe.operators import clean, wide
from barframe.schemas import QUOTE_FEED

D = dt.date
FETCH = dt.datetime(2025, 1, 7, 8, 0, 0)

WIDE_ROWS = [
    # seq, Date, AAA_Close, AAA_Adj Close, AAA_Volume, BBB_Close, BBB_Adj_Close, BBB_Volume
    (1, "2025-01-02T09:30:00-05:00", "10", "9.5", "100", "20", None, "200"),
    (2, "2025-01-03T23:30:00-05:00", "11", None, "x", "NaN", None, "210"),
    (3, "not-a-date", "12", "11.5", "120", "22", "21.5", "220"),
    (4, "2025-01-02T16:00:00-05:00", "99", "99", "999", "bad", None, "999"),
    (5, "2025-01-06T09:30:00-05:00", "13", "12.5", "130", "23", None, "230"),
]
EXPECTED = [
    ("AAA", D(2025, 1, 2), 10.0, 9.5, 100),
    ("AAA", D(2025, 1, 3), 11.0, None, None),
    ("AAA", D(2025, 1, 6), 13.0, 12.5, 130),
    ("BBB", D(2025, 1, 2), 20.0, 20.0, 200),
    ("BBB", D(2025, 1, 6), 23.0, 23.0, 230),
]


def _wide_frame(spark):
    schema = (
        "seq bigint, quote_ts string, `AAA_Close` string, `AAA_Adj Close` string, `AAA_Volume` string, "
        "`BBB_Close` string, `BBB_Adj_Close` string, `BBB_Volume` string"
    )
    df = spark.createDataFrame(WIDE_ROWS, schema)
    return df.select(F.lit(1).cast("bigint").alias("batch_id"), F.lit(FETCH).alias("fetched_at"), "*")


def test_clean_wide_hand_worked(spark):
    out = wide.clean_wide(_wide_frame(spark), [" aaa ", "BBB", "CCC"])
    got = sorted((r.symbol, r.trade_date, r.close, r.adj_close, r.volume) for r in out.collect())
    assert got == EXPECTED
    assert all(r.open is None and r.high is None and r.low is None for r in out.collect())


def test_unpivot_resolves_spellings(spark):
    out = wide.unpivot_quotes(_wide_frame(spark), ["AAA", "BBB", "CCC"])
    rows = {(r.seq, r.symbol): r for r in out.collect()}
    assert len(rows) == 15
    assert rows[(1, "AAA")].adj_close == "9.5"
    assert rows[(3, "BBB")].adj_close == "21.5"
    assert rows[(1, "CCC")].close is None


def _feed_rows(spark, rows):
    return spark.createDataFrame(rows, QUOTE_FEED)


def _long_rows():
    nan = float("nan")
    out = []
    for seq, date, aaa_c, aaa_a, aaa_v, bbb_c, bbb_a, bbb_v in WIDE_ROWS:

        def num(x):
            try:
                return float(x)
            except (TypeError, ValueError):
                return None

        out.append((1, seq, 7, FETCH, " aaa ", date, None, None, None, num(aaa_c), num(aaa_a), num(aaa_v)))
        out.append((1, seq, 7, FETCH, "BBB", date, None, None, None, num(bbb_c), num(bbb_a), num(bbb_v)))
    # Odd lines: NULL and blank tickers, NaN close, an exact repeat, a fractional volume.
    out.append((1, 6, 7, FETCH, None, "2025-01-07", None, None, None, 5.0, 5.0, 1.0))
    out.append((1, 7, 7, FETCH, " \t", "2025-01-07", None, None, None, 5.0, 5.0, 1.0))
    out.append((1, 8, 7, FETCH, "ccc", "2025-01-07", None, None, None, nan, 1.0, 1.0))
    out.append((1, 5, 7, FETCH, "BBB", "2025-01-06T09:30:00-05:00", None, None, None, 23.0, None, 230.0))
    out.append((2, 1, 7, FETCH, "ddd", "2025-01-07", None, None, None, 4.0, 4.0, 10.5))
    return out


def test_clean_feed_hand_worked(spark):
    bars = clean.clean_feed(_feed_rows(spark, _long_rows()))
    got = sorted((r.symbol, r.trade_date, r.close, r.adj_close, r.volume) for r in bars.where("batch_id = 1").collect())
    assert got == EXPECTED
    ddd = bars.where("batch_id = 2").collect()
    assert [(r.symbol, r.volume) for r in ddd] == [("DDD", None)]


def test_classification_covers_every_line(spark):
    feed = _feed_rows(spark, _long_rows())
    pieces = clean.classify_lines(feed)
    totals = pieces.agg(F.sum("kept"), F.sum("rejected"), F.sum("copies")).first()
    assert totals[0] == clean.clean_feed(feed).count()
    assert totals[0] + totals[1] == totals[2] == feed.count()
    reasons = {r.reason: r.n for r in clean.rejected_lines(feed).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert reasons == {"NO_SYMBOL": 2, "BAD_DATE": 2, "NO_CLOSE": 3, "DUPLICATE": 2}


def test_many_copies_of_one_line(spark):
    # Made-up feed where one line is repeated far more often than any other.
    rows = _long_rows() + [_long_rows()[0]] * 500
    feed = _feed_rows(spark, rows).repartition(4)
    assert clean.clean_feed(feed).where("batch_id = 1").count() == 5
    dup = clean.rejected_lines(feed).where("reason = 'DUPLICATE'").count()
    assert dup == 2 + 500


def test_fill_adj_close_is_all_or_nothing(spark):
    lines = clean.usable_lines(_feed_rows(spark, _long_rows()))
    out = {(r.symbol, r.seq): r for r in clean.fill_adj_close(lines).collect()}
    assert out[("AAA", 2)].adj_close is None and not out[("AAA", 2)].filled
    assert out[("BBB", 1)].adj_close == 20.0 and out[("BBB", 1)].filled


def test_landed_csv_and_json_clean_like_parquet(spark, tmp_path):
    from barframe.sources.landed import read_landed

    feed = _feed_rows(spark, [r for r in _long_rows() if r[1] != 8])
    expected = sorted(clean.clean_feed(feed).collect(), key=lambda r: tuple(str(x) for x in r))
    for fmt in ["parquet", "csv", "json"]:
        path = str(tmp_path / fmt)
        writer = feed.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(path)
        got = clean.clean_feed(read_landed(spark, path, fmt)).collect()
        assert sorted(got, key=lambda r: tuple(str(x) for x in r)) == expected, fmt
