"""Column expressions shared by the operators; all run inside the JVM."""

from barframe.functions.text import (
    nan_to_null,
    normalize_symbol,
    parse_number,
    parse_trade_date,
    whole_long,
)
from barframe.functions.watchlist import watchlist_items

__all__ = [
    "nan_to_null",
    "normalize_symbol",
    "parse_number",
    "parse_trade_date",
    "watchlist_items",
    "whole_long",
]
