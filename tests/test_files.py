"""Price files: sorted, of bounded size, with separate ticker ranges."""

import datetime as dt
import glob

import pyarrow.parquet as pq

from barframe.plans.files import write_ticker_files
from barframe.schemas import STOCK_PRICES

SIZES = {"A": 4, "B": 5, "BÄ": 2, "Ba": 30, "C": 1, "D": 1, "a": 6}


def test_files_of_a_month(spark, tmp_path):
    day = lambda month, k: dt.date(2024, month, 1 + k % 28)
    rows = [(day(m, k), s, None, None, None, float(k), None, k, None) for m in (1, 2) for s, n in SIZES.items() for k in range(n * m)]
    prices = spark.createDataFrame(rows, STOCK_PRICES).repartition(5)
    write_ticker_files(prices.where("symbol = 'A'"), str(tmp_path / "files"), 10)  # replaced by the next call
    found = write_ticker_files(prices, str(tmp_path / "files"), 10).collect()
    for month in (1, 2):
        files = sorted((r.first_symbol.encode(), r.last_symbol.encode(), r.rows) for r in found if r.month.month == month)
        assert sum(f[2] for f in files) == month * sum(SIZES.values())
        assert all(n <= 10 or first == last for first, last, n in files)
        for (_, last, n), (first, _, m) in zip(files, files[1:]):
            assert last < first and n + m > 10
    names = glob.glob(f"{tmp_path}/files/month=*/file=*/*.parquet")
    assert len(names) == len(found)
    for name in names:
        keys = [(r["symbol"].encode(), r["trade_date"]) for r in pq.ParquetFile(name).read(["symbol", "trade_date"]).to_pylist()]
        assert keys == sorted(keys)


def test_a_ticker_filter_skips_row_groups(spark, tmp_path):
    rows = [(dt.date(2024, 1, 2), f"T{k:03d}", None, None, None, 1.0, None, k, None) for k in range(100)]
    write_ticker_files(spark.createDataFrame(rows, STOCK_PRICES), str(tmp_path / "files"), 20)
    ranges = [pq.ParquetFile(f).metadata.row_group(0).column(0) for f in glob.glob(f"{tmp_path}/files/*/*/*.parquet")]
    assert len(ranges) == 5
    names = [pq.ParquetFile(f).read(["symbol"])["symbol"].to_pylist() for f in glob.glob(f"{tmp_path}/files/*/*/*.parquet")]
    assert sum("T042" >= min(n) and "T042" <= max(n) for n in names) == 1
