"""Jobs over landed quote deliveries: parsing, cleaning and delivery views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.functions import normalize_symbol, parse_trade_date
from barframe.operators import clean, deliveries, wide
from barframe.operators import watchlists as wl
from barframe.plans.defaults import LANDED_AS_OF, LOOKBACK_DAYS, WIDE_TICKERS
from barframe.session import run_folder
from barframe.sources import read_table
from barframe.sources.landed import read_landed, read_quotes
from barframe.sources.store import read_back, replace_table
from barframe.sources.tables import read_wide, table_path


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quote_feed")


def parse_watchlists(spark: SparkSession, base: str) -> DataFrame:
    """Each watchlist setting as its distinct normalised tickers."""
    return wl.parse_watchlists(read_table(spark, base, "symbol_lists"))


def watched_symbols(spark: SparkSession, base: str) -> DataFrame:
    """The forecast watchlist, with the number of forecast lists naming each ticker."""
    return wl.watched(read_table(spark, base, "symbol_lists"))


def parse_quote_dates(spark: SparkSession, base: str) -> DataFrame:
    """The wall-clock trading date of every landed line (NULL when the text is not a date)."""
    return _feed(spark, base).select("batch_id", "seq", "quote_ts", parse_trade_date("quote_ts").alias("trade_date"))


def normalize_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct landed ticker spelling, its normalised ticker and its line count."""
    feed = _feed(spark, base).where(F.col("symbol").isNotNull())
    counts = feed.groupBy(F.col("symbol").alias("raw_symbol")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("raw_symbol", normalize_symbol("raw_symbol").alias("symbol"), "lines")


def unpivot_wide_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Wide frames as one raw text row per line and ticker."""
    out = wide.unpivot_quotes(read_wide(spark, base), WIDE_TICKERS)
    return out.drop("fetched_at")


def coerce_wide_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Wide text cells as numbers, junk as NULL, volume whole or NULL."""
    out = wide.coerce_numbers(wide.unpivot_quotes(read_wide(spark, base), WIDE_TICKERS))
    return out.select("batch_id", "seq", "symbol", "open", "high", "low", "close", "adj_close", "volume")


def fill_adj_close(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted-close fallback per ticker and batch, flagged per line."""
    out = clean.fill_adj_close(clean.usable_lines(_feed(spark, base)))
    return out.select("batch_id", "seq", "symbol", "close", "adj_close", "filled")


def drop_incomplete_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines with a ticker, a trading date and a close."""
    out = clean.drop_incomplete(clean.prepare_lines(_feed(spark, base)))
    return out.select("batch_id", "seq", "symbol", "trade_date", "close", "volume")


def dedupe_batch_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Per batch, ticker and day, the complete line with the lowest seq and how many others there were."""
    complete = clean.drop_incomplete(clean.prepare_lines(_feed(spark, base)))
    out = clean.first_per_key(complete, ["batch_id", "symbol", "trade_date"], "seq", ["close"])
    return out.select("batch_id", "symbol", "trade_date", "seq", "close", "dropped")


def clean_feed_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every landed long batch cleaned into typed bars, one per batch, ticker and day.

    The landed files are read with the declared feed schema.
    """
    return clean.clean_feed(read_landed(spark, table_path(base, "quote_feed")))


def clean_wide_batches(spark: SparkSession, base: str) -> DataFrame:
    """Every landed wide frame cleaned into long typed bars."""
    return wide.clean_wide(read_wide(spark, base), WIDE_TICKERS)


def read_landed_quotes(
    spark: SparkSession, base: str, as_of: dt.date = LANDED_AS_OF, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Landed lines of the ingest watchlists' tickers in ``[as_of - days, as_of)``."""
    tickers = wl.parse_watchlists(read_table(spark, base, "symbol_lists").where(F.col("list_kind") == wl.INGEST_KIND))
    start = as_of - dt.timedelta(days=days)
    return read_quotes(_feed(spark, base), tickers.select("symbol"), start, as_of)


def batch_row_status(spark: SparkSession, base: str) -> DataFrame:
    """Guard rows: batches that clean to nothing are 'EMPTY' and later stages skip them."""
    feed = _feed(spark, base)
    return deliveries.batch_row_status(feed, clean.clean_feed(feed))


def quarantine_bad_quotes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rejected landed lines with the first reason, written to a quarantine table."""
    rejected = clean.rejected_lines(_feed(spark, base))
    target = target or f"{run_folder(spark, 'quarantine')}/quote_quarantine"
    replace_table(rejected, target)
    return read_back(spark, target, rejected.schema)


def feed_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose clean close or volume changed between successive deliveries."""
    feed = _feed(spark, base)
    return deliveries.feed_corrections(clean.clean_feed_ordered(feed))


def late_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, how late clean bars first arrive after the trading day."""
    feed = _feed(spark, base)
    return deliveries.late_deliveries(clean.clean_feed_ordered(feed))


def symbol_row_skew(spark: SparkSession, base: str) -> DataFrame:
    """Share of landed lines per normalised ticker, exposing hot keys."""
    feed = _feed(spark, base)
    total = feed.count()
    return deliveries.symbol_row_skew(clean.prepare_lines(feed), total)


def approx_distinct_keys_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch date, lines and distinct ticker-days delivered (exact; see the operator for a sketch)."""
    return deliveries.distinct_keys_per_fetch_date(clean.prepare_lines(_feed(spark, base)))


def load_latency_by_list(spark: SparkSession, base: str) -> DataFrame:
    """Per ingest watchlist, delay from trading day to the first clean delivery, to size the daily schedule."""
    feed = _feed(spark, base)
    return deliveries.latency_by_list(clean.with_batch_list(clean.clean_feed_ordered(feed), feed))
