"""Storing the price table so that a query for a few tickers and dates reads only a few files."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.operators.joins import bounded_broadcast
from barframe.plans.loads import ingest_quote_feed
from barframe.session import run_folder
from barframe.sources.store import MONTH_COL, with_month

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_FILE = 100_000


def cut_tickers(rows_per_file: int):
    """Per month: give tickers, in order, to a file until the next one would overfill it."""

    def run(tickers: pd.DataFrame) -> pd.DataFrame:
        tickers = tickers.assign(key=tickers["symbol"].str.encode("utf-8")).sort_values("key")
        files, file, held = [], 0, 0
        for n in tickers["n"]:
            if held and held + n > rows_per_file:
                file, held = file + 1, 0
            held += n
            files.append(file)
        return tickers.assign(file=files)[["month", "symbol", "file"]]

    return run


def write_ticker_files(prices: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write ``prices`` as sorted files with separate ticker ranges, in place of earlier ones; a row for each file.

    A file holds tickers of one month, all rows of each, and at most
    ``rows_per_file`` rows unless it has a single ticker. Only row counts by
    month and ticker are looked at to find the cuts.
    """
    spark, rows = prices.sparkSession, with_month(prices, "trade_date")
    sizes = rows.groupBy(MONTH_COL, "symbol").agg(F.count(F.lit(1)).alias("n"))
    files = sizes.groupBy(MONTH_COL).applyInPandas(cut_tickers(rows_per_file), "month date, symbol string, file int")
    dealt = rows.join(bounded_broadcast(files), [MONTH_COL, "symbol"]).repartition(MONTH_COL, "file")
    ordered = dealt.select(*prices.columns, MONTH_COL, "file").sortWithinPartitions(MONTH_COL, "file", "symbol", "trade_date")
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH_COL, "file").parquet(path)
    written = spark.read.schema(ordered.schema).parquet(path)
    return written.groupBy(MONTH_COL, "file").agg(
        F.min("symbol").alias("first_symbol"), F.max("symbol").alias("last_symbol"), F.count(F.lit(1)).alias("rows")
    ).drop("file")


def store_price_files(spark: SparkSession, base: str, target: str | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Store the price table (by default after a full load) as sorted files of useful size; lists the files."""
    prices = ingest_quote_feed(spark, base) if prices is None else prices
    return write_ticker_files(prices, target or f"{run_folder(spark, 'price-files')}/stock_prices")
