"""Lenient parsing of landed text and numbers, as built-in column expressions.

Quote services deliver tickers with stray white space and mixed case, bar times
in several layouts with or without a UTC offset, and numbers with junk tokens.
Every function here maps junk to NULL instead of failing, and never leaves a
NaN behind: NaN is non-NULL in Spark and sorts above every number, so it would
pass NULL filters and count as a gain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar time: a calendar date, optionally a valid time of day (T or space), then an optional offset.
_BAR_TIME = r"^\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# White space stripped from both ends of landed text: space, tab, newline, vertical tab, form feed, return.
_WHITE_SPACE = " \t\n\u000b\f\r"

_LONG_LIMIT = 9.2e18


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Text without leading or trailing white space (tabs and newlines included)."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def normalize_symbol(c) -> Column:
    """Strip surrounding white space (spaces, tabs, newlines) and upper-case.

    Empty text after stripping becomes NULL, so blank tickers drop out with
    NULL ones.
    """
    stripped = F.upper(strip_space(c))
    return F.when(stripped != "", stripped)


def parse_trade_date(c) -> Column:
    """The calendar date written in a bar-time text, keeping wall-clock time.

    ``2025-01-03 23:30:00-05:00`` gives 2025-01-03: the offset is ignored rather
    than applied, as a quote service's local trading day is what the text names.
    The date must exist in the calendar and a time, when present, must be a
    valid time of day; impossible dates (2025-13-45, 0000-00-00), bare years
    and other text give NULL.
    """
    text = strip_space(c)
    return F.when(text.rlike(_BAR_TIME), F.substring(text, 1, 10).try_cast("date"))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def parse_number(c) -> Column:
    """Decimal text (scientific notation allowed) to double; junk and NaN to NULL."""
    text = strip_space(c)
    return F.when(text.rlike(_NUMBER_SHAPE), text.try_cast("double"))


def whole_long(c) -> Column:
    """A double that holds a whole number, as BIGINT; fractions and NaN give NULL."""
    col = _col(c)
    whole = (~F.isnan(col)) & (F.abs(col) < F.lit(_LONG_LIMIT)) & (col == F.floor(col))
    return F.when(whole, col.cast("bigint"))
