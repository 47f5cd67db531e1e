import datetime as dt
import os

from barframe.operators import clean, deliveries
from barframe.operators.merge import upsert
from barframe.plans.loads import latest_deliveries
from barframe.schemas import QUOTE_FEED, STOCK_PRICES
from barframe.streaming.ingest import (
    StreamPaths,
    ingest_stream,
    quality_stream,
    streamed_indicators,
    streamed_prices,
    streamed_quality,
)
from barframe.operators import indicators as ind

RUN = dt.datetime(2026, 1, 1, 7, 0, 0)
D = dt.date


def _line(batch, seq, fetched, symbol, day, close, volume=100.0, adj=None):
    return (batch, seq, 1, fetched, symbol, f"{day.isoformat()} 00:00:00-05:00", None, None, None, close, adj, volume)


def _deliveries():
    """Made-up deliveries: corrections, a late old batch, junk lines and a batch split over two files."""
    f = [dt.datetime(2025, 3, d, 18, 0) for d in range(1, 8)]
    days = [D(2025, 2, 24) + dt.timedelta(days=k) for k in range(5)]
    files = [
        [_line(1, 1, f[1], "aaa", days[0], 10.0), _line(1, 2, f[1], "BBB", days[0], 20.0), _line(1, 3, f[1], " bbb ", days[1], 21.0)],
        [_line(2, 1, f[2], "AAA", days[0], 10.5, 150.0), _line(2, 2, f[2], "AAA", days[1], 11.0), _line(2, 3, f[2], None, days[1], 1.0)],
        # A batch fetched before batch 2 that lands after it: it must not undo batch 2's correction.
        [_line(3, 1, f[0], "AAA", days[0], 9.0), _line(3, 2, f[0], "CCC", days[2], 30.0, adj=29.0)],
        # Batch 4 is split over two files; its lowest seq for AAA day 2 arrives second.
        [_line(4, 5, f[3], "AAA", days[2], 12.5), _line(4, 6, f[3], "CCC", days[2], float("nan"))],
        [_line(4, 1, f[3], "AAA", days[2], 12.0), _line(4, 2, f[3], "AAA", days[3], 13.0), _line(4, 2, f[3], "AAA", days[3], 13.0)],
    ]
    return files


def _stored(spark):
    rows = [
        (D(2025, 2, 24), "AAA", None, None, None, 1.0, 1.0, 1, dt.datetime(2025, 1, 1)),
        (D(2025, 2, 24), "AAA", None, None, None, 2.0, 2.0, 2, dt.datetime(2025, 1, 1)),
        (D(2025, 1, 15), "ZZZ", None, None, None, 5.0, 5.0, 5, dt.datetime(2025, 1, 1)),
    ]
    return spark.createDataFrame(rows, STOCK_PRICES)


def _land(spark, folder, files):
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, QUOTE_FEED).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")
        for name in os.listdir(f"{folder}/part{k}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/part{k}/{name}", f"{folder}/landed-{k:03d}.parquet")


def _expected(spark, files):
    feed = spark.createDataFrame([r for rows in files for r in rows], QUOTE_FEED)
    bars = clean.with_batch_order(clean.clean_feed(feed), feed)
    return upsert(_stored(spark), latest_deliveries(bars, RUN), ["symbol", "trade_date"])


def _sorted(df):
    return sorted(df.collect(), key=lambda r: tuple(str(x) for x in r))


def test_stream_survives_restart_late_batches_and_replay(spark, tmp_path):
    files = _deliveries()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    paths = StreamPaths(str(tmp_path / "tables"))

    _land(spark, landing, files[:2])
    ingest_stream(spark, landing, _stored(spark), paths, RUN, "landed-*.parquet", files_per_trigger=1)
    assert _sorted(streamed_prices(spark, paths)) == _sorted(_expected(spark, files[:2]))

    # Restart after more files landed, one micro-batch per file.
    _land(spark, landing, files)
    ingest_stream(spark, landing, _stored(spark), paths, RUN, "landed-*.parquet", files_per_trigger=1)
    expected = _sorted(_expected(spark, files))
    assert _sorted(streamed_prices(spark, paths)) == expected

    # Forget that the last micro-batch committed: the restart replays it.
    commits = tmp_path / "tables" / "checkpoints" / "prices" / "commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(commits / str(last))
    if (commits / f".{last}.crc").exists():
        os.remove(commits / f".{last}.crc")
    ingest_stream(spark, landing, _stored(spark), paths, RUN, "landed-*.parquet", files_per_trigger=1)
    assert _sorted(streamed_prices(spark, paths)) == expected


def test_stream_in_one_batch_equals_many(spark, tmp_path):
    files = _deliveries()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, landing, files)
    paths = StreamPaths(str(tmp_path / "tables"))
    ingest_stream(spark, landing, _stored(spark), paths, RUN, "landed-*.parquet", with_indicators=True)
    assert _sorted(streamed_prices(spark, paths)) == _sorted(_expected(spark, files))
    expected_ind = ind.indicators(_expected(spark, files), RUN)
    assert _sorted(streamed_indicators(spark, paths)) == _sorted(expected_ind)


def test_stream_quality_counts(spark, tmp_path):
    files = _deliveries()
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land(spark, landing, files)
    paths = StreamPaths(str(tmp_path / "tables"))
    quality_stream(spark, landing, paths, "landed-*.parquet", files_per_trigger=1)
    feed = spark.createDataFrame([r for rows in files for r in rows], QUOTE_FEED)
    got = _sorted(streamed_quality(spark, paths))
    assert got == _sorted(deliveries.batch_quality(feed))
    assert all(r.lines == r.kept + r.no_symbol + r.bad_date + r.no_close + r.duplicate for r in got)


def test_jobs_read_a_feed_of_one_file_or_many(spark, data_root, tmp_path):
    """The streams read the landed quotes whether they are one file or a folder of part files."""
    from barframe.streaming.jobs import stream_batch_quality

    base = f"{data_root}/sf0.001"
    spark.read.parquet(f"{base}/quote_feed.parquet").repartition(4, "batch_id").write.parquet(str(tmp_path / "quote_feed.parquet"))
    one, many = (sorted(map(str, stream_batch_quality(spark, folder).collect())) for folder in (base, str(tmp_path)))
    assert one and one == many
