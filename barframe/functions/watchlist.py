"""Watchlist settings: typed ticker lists stored as text.

A setting is either a JSON array of tickers or comma-separated text. Items are
stripped and upper-cased, blanks are dropped and repeats collapse, so case,
spacing and repetition never change which tickers are watched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barframe.functions.text import normalize_symbol, strip_space


def watchlist_items(c) -> Column:
    """``array<string>`` of distinct normalised tickers named by a setting text.

    NULL, empty text and ``[]`` give an empty array; items of a JSON array that
    are not strings name no ticker.
    """
    text = F.col(c) if isinstance(c, str) else c
    trimmed = strip_space(text)
    values = F.from_json(F.when(trimmed.startswith("["), trimmed), "array<variant>")
    strings = F.filter(values, lambda item: F.schema_of_variant(item) == "STRING")
    as_json = F.transform(strings, lambda item: item.cast("string"))
    items = F.coalesce(as_json, F.split(F.coalesce(text, F.lit("")), ","))
    cleaned = F.transform(items, lambda item: normalize_symbol(item))
    return F.array_distinct(F.filter(cleaned, lambda item: item.isNotNull()))
