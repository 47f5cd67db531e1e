"""Watchlists: which tickers each setting names, and the forecast watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions import watchlist_items

FORECAST_KIND = "forecast"
INGEST_KIND = "ingest"


def parse_watchlists(lists: DataFrame) -> DataFrame:
    """One row per (list_id, symbol): each list's distinct normalised tickers."""
    return lists.select("list_id", "list_kind", F.explode(watchlist_items("raw_value")).alias("symbol"))


def watched(lists: DataFrame, kind: str = FORECAST_KIND) -> DataFrame:
    """Distinct tickers named by any list of ``kind``, with the number of lists naming each."""
    parsed = parse_watchlists(lists.where(F.col("list_kind") == kind))
    return parsed.groupBy("symbol").agg(F.count(F.lit(1)).alias("lists"))
