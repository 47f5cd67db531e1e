"""Landed quote deliveries: typed reads of files as a quote service wrote them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barframe.functions import normalize_symbol, parse_trade_date
from barframe.operators.joins import bounded_broadcast
from barframe.operators.shaping import lookback
from barframe.schemas import QUOTE_FEED


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed long quote files with the declared feed schema.

    Parquet, CSV (with a header) and JSON lines are accepted, so a landing
    folder may hold whatever the fetcher wrote.
    """
    reader = spark.read.schema(QUOTE_FEED).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)


def read_quotes(
    feed: DataFrame,
    symbols: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Landed lines for a ticker list and a trade-date window ``[start, end)``.

    ``symbols`` is a one-column DataFrame of normalised tickers. Values stay as
    landed (NaN and repeats included); only the ticker is normalised and the
    trade date parsed. Lines whose bar time does not parse are left out.
    """
    lines = feed.select(
        "batch_id",
        "seq",
        normalize_symbol("symbol").alias("symbol"),
        parse_trade_date("quote_ts").alias("trade_date"),
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "volume",
    )
    days = (end - start).days
    watched = bounded_broadcast(symbols.select("symbol").distinct())
    return lookback(lines, end, days, end).join(watched, "symbol", "left_semi").select(
        "batch_id", "seq", "symbol", "trade_date", "open", "high", "low", "close", "adj_close", "volume"
    )
