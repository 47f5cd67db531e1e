import datetime as dt

from pyspark.sql import functions as F

from barframe.operators import history
from barframe.operators.merge import latest_per_key, running_total, upsert
from barframe.schemas import STOCK_PRICES, STOCK_SNAPSHOT

D = dt.date
T1 = dt.datetime(2025, 1, 8, 7, 0, 0)
T2 = dt.datetime(2025, 1, 10, 7, 0, 0)
KEY = ["symbol", "trade_date"]


def _rows(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def _batch(spark, rows, ts):
    data = [(D(2025, 1, d), "AAA", o, None, None, c, c, v, ts) for d, o, c, v in rows]
    return spark.createDataFrame(data, STOCK_PRICES)


BATCH1 = [(2, 9.0, 10.0, 100), (3, 10.0, 11.0, 110), (6, 11.0, 12.0, None), (7, 12.0, 13.0, 130), (8, 13.0, 14.0, 140)]
BATCH2 = [(2, 9.0, 10.0, 100), (3, 10.0, 11.5, 110), (6, 11.0, 12.0, 120), (7, None, 13.0, 130), (9, 14.0, 15.0, 150)]


def test_upsert_and_snapshot_hand_worked(spark):
    empty_prices = spark.createDataFrame([], STOCK_PRICES)
    empty_history = spark.createDataFrame([], STOCK_SNAPSHOT)
    b1, b2 = _batch(spark, BATCH1, T1), _batch(spark, BATCH2, T2)

    prices1 = upsert(empty_prices, b1, KEY)
    hist1 = history.snapshot(empty_history, prices1, T1)
    prices2 = upsert(prices1, b2, KEY)
    hist2 = history.snapshot(hist1, prices2, T2)

    p = {r.trade_date.day: r for r in prices2.collect()}
    assert len(p) == 6
    assert p[2].load_ts == T2 and p[2].close == 10.0
    assert p[3].close == 11.5
    assert p[6].volume == 120
    assert p[7].open is None
    assert p[8].load_ts == T1
    assert p[9].close == 15.0

    h = hist2.collect()
    assert len(h) == 8
    open_rows = [r for r in h if r.valid_to is None]
    assert len(open_rows) == 6
    by_day = {}
    for r in h:
        by_day.setdefault(r.trade_date.day, []).append(r)
    assert sorted((r.valid_from, r.valid_to) for r in by_day[3]) == [(T1, T2), (T2, None)]
    assert sorted((r.valid_from, r.valid_to) for r in by_day[6]) == [(T1, T2), (T2, None)]
    assert [r.open for r in by_day[7]] == [12.0]
    assert [r.valid_from for r in by_day[8]] == [T1]
    assert [r.valid_from for r in by_day[9]] == [T2]
    assert len({r.scd_id for r in h}) == 8

    # Repeating the t2 batch and its snapshot changes nothing.
    again = history.snapshot(hist2, upsert(prices2, b2, KEY), T2)
    assert _rows(again.collect()) == _rows(h)
    assert _rows(upsert(prices2, b2, KEY).collect()) == _rows(prices2.collect())


def test_upsert_keeps_stored_duplicates(spark):
    stored = _batch(spark, [(2, 1.0, 1.0, 1), (2, 2.0, 2.0, 2), (3, 3.0, 3.0, 3)], T1)
    out = upsert(stored, _batch(spark, [(2, 9.0, 9.0, 9)], T2), KEY).collect()
    assert sorted((r.trade_date.day, r.close) for r in out) == [(2, 9.0), (2, 9.0), (3, 3.0)]


def test_latest_per_key_follows_fetch_order(spark):
    rows = [
        ("AAA", D(2025, 1, 2), dt.datetime(2025, 1, 3), 5, 10.0),
        ("AAA", D(2025, 1, 2), dt.datetime(2025, 1, 4), 1, 11.0),
        ("AAA", D(2025, 1, 2), dt.datetime(2025, 1, 4), 3, 12.0),
        ("BBB", D(2025, 1, 2), dt.datetime(2025, 1, 2), 9, None),
    ]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, fetched_at timestamp_ntz, batch_id bigint, close double")
    out = {r.symbol: r.close for r in latest_per_key(df, KEY, ["fetched_at", "batch_id"], ["close"]).collect()}
    assert out == {"AAA": 12.0, "BBB": None}


def test_running_total_matches_python(spark):
    rows = [(i, D(2025, 1, 1 + i // 4), i % 3) for i in range(30)]
    df = spark.createDataFrame(rows, "id bigint, day date, v bigint")
    out = {r.id: r.total for r in running_total(df, ["id"], "v", "day", "total").collect()}
    acc, expected = 0, {}
    for i, _, v in rows:
        acc += v
        expected[i] = acc
    assert out == expected


def _history(spark, rows):
    data = [
        (D(2025, 1, 2), sym, None, None, None, 1.0, 1.0, 1, None, sid, vf, vf, vt)
        for sym, sid, vf, vt in rows
    ]
    return spark.createDataFrame(data, STOCK_SNAPSHOT)


def _brute_overlaps(intervals):
    inf = dt.datetime.max
    good = [(s, e) for s, e in intervals if e is None or e > s]
    n = 0
    for i in range(len(good)):
        for j in range(i + 1, len(good)):
            (s1, e1), (s2, e2) = good[i], good[j]
            if s1 < (e2 or inf) and s2 < (e1 or inf):
                n += 1
    return n


def test_version_checks_match_brute_force(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    rows = [
        ("OK", "a", t[0], t[1]),
        ("OK", "b", t[1], None),
        ("TWO_OPEN", "c", t[0], None),
        ("TWO_OPEN", "d", t[2], None),
        ("OVERLAP", "e", t[0], t[4]),
        ("OVERLAP", "f", t[2], t[5]),
        ("OVERLAP", "g", t[3], None),
        ("SAME_START", "h", t[1], t[3]),
        ("SAME_START", "i", t[1], None),
        ("BAD", "j", t[3], t[2]),
        ("BAD", "k", t[0], None),
        ("NO_OPEN", "l", t[0], t[1]),
        ("REPEAT", "a", t[0], None),
    ]
    out = {r.symbol: r for r in history.version_checks(_history(spark, rows)).collect()}
    assert "OK" not in out or out["OK"].repeated_ids == 1
    assert out["TWO_OPEN"].open_versions == 2
    assert out["NO_OPEN"].open_versions == 0
    assert out["BAD"].bad_intervals == 1
    assert out["REPEAT"].repeated_ids == 1
    for sym in ["TWO_OPEN", "OVERLAP", "SAME_START", "BAD"]:
        intervals = [(vf, vt) for s, _, vf, vt in rows if s == sym]
        assert out[sym].overlaps == _brute_overlaps(intervals), sym


def test_change_log_and_as_of(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    data = [
        (D(2025, 1, 2), "AAA", None, None, None, 1.0, 1.0, 10, None, "x", t[0], t[0], t[1]),
        (D(2025, 1, 2), "AAA", None, None, None, 2.0, 2.0, 20, None, "y", t[1], t[1], None),
        (D(2025, 1, 3), "AAA", None, None, None, 5.0, 5.0, 50, None, "z", t[0], t[0], t[2]),
    ]
    hist = spark.createDataFrame(data, STOCK_SNAPSHOT)
    log = history.change_log(hist).collect()
    assert [(r.old_close, r.new_close, r.changed_at) for r in log] == [(1.0, 2.0, t[1])]
    at = history.as_of(hist, t[1]).orderBy("trade_date").collect()
    assert [(r.trade_date.day, r.close) for r in at] == [(2, 2.0), (3, 5.0)]
    assert "load_ts" not in history.as_of(hist, t[1]).columns
    assert history.as_of(hist, t[0]).where(F.col("close") == 2.0).count() == 0


def test_record_history_rewrites_only_touched_months(spark, tmp_path):
    import os

    from barframe.plans.history import record_history
    from barframe.sources.store import create_if_absent, read_partitioned

    old = [
        (D(2024, 11, 4), "AAA", None, None, None, 5.0, 5.0, 50, T1, "v1", T1, T1, None),
        (D(2025, 1, 2), "AAA", None, None, None, 10.0, 10.0, 100, T1, "v2", T1, T1, None),
    ]
    target = str(tmp_path / "history")
    create_if_absent(spark, target, spark.createDataFrame(old, STOCK_SNAPSHOT), "trade_date")
    november = tmp_path / "history" / "month=2024-11-01"
    before = sorted(os.listdir(november))

    source = _batch(spark, [(2, 9.0, 10.5, 100)], T2).unionByName(
        spark.createDataFrame([(D(2024, 11, 4), "AAA", None, None, None, 5.0, 5.0, 50, T1)], STOCK_PRICES)
    )
    record_history(spark, target, source, T2, str(tmp_path / "stage1"))
    first = _rows(read_partitioned(spark, target, STOCK_SNAPSHOT).collect())
    assert sorted(os.listdir(november)) == before
    assert len(first) == 3
    assert sum(1 for r in first if r.valid_to == T2) == 1

    record_history(spark, target, source, T2, str(tmp_path / "stage2"))
    assert _rows(read_partitioned(spark, target, STOCK_SNAPSHOT).collect()) == first


def test_snapshot_shuffles_prices_and_open_versions_once(spark):
    rows = history.snapshot(spark.createDataFrame([], STOCK_SNAPSHOT), _batch(spark, BATCH1, T1), T1)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_snapshot_closes_every_open_version_of_a_changed_key(spark):
    open_row = lambda symbol, close, scd_id: (D(2025, 1, 2), symbol, None, None, None, close, None, 1, T1, scd_id, T1, T1, None)
    stored = spark.createDataFrame([open_row("AAA", 1.0, "a"), open_row("AAA", 2.0, "b"), open_row("BBB", 1.0, "c")], STOCK_SNAPSHOT)
    price = lambda symbol, close: (D(2025, 1, 2), symbol, None, None, None, close, None, 1, T2)
    source = spark.createDataFrame([price("AAA", 2.0), price("BBB", 1.0), price("CCC", None)], STOCK_PRICES)
    found = {(r.symbol, r.close, r.valid_from, r.valid_to) for r in history.snapshot(stored, source, T2).collect()}
    assert found == {("AAA", 1.0, T1, T2), ("AAA", 2.0, T1, T2), ("AAA", 2.0, T2, None), ("BBB", 1.0, T1, None), ("CCC", None, T2, None)}
