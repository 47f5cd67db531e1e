"""Wide quote frames: one row per fetched date with ``<ticker>_<field>`` text columns.

Column spellings are resolved by existence, per ticker: ``<t>_open``,
``<t>_high``, ``<t>_low``, ``<t>_close``, ``<t>_volume``, and the adjusted close
from ``<t>_adjclose`` or else ``<t>_adj_close``. A field with no column is NULL.
The reshape to long rows is one ``inline`` over an array of same-typed structs,
a narrow transformation with no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.functions import parse_number, parse_trade_date, whole_long
from barframe.functions.text import strip_space
from barframe.operators.clean import BAR_COLUMNS, day_firsts

FIELDS = ["open", "high", "low", "close", "adj_close", "volume"]
# Spellings tried for each field, in order of preference.
SPELLINGS = {
    "open": ["open"],
    "high": ["high"],
    "low": ["low"],
    "close": ["close"],
    "adj_close": ["adjclose", "adj_close", "adj close"],
    "volume": ["volume"],
}
_FIELD_SUFFIX = re.compile(r"^(.+?)_(open|high|low|close|adjclose|adj_close|adj close|volume)$", re.IGNORECASE)


def wide_tickers(df: DataFrame) -> list[str]:
    """Tickers that have at least one field column, upper-cased, sorted."""
    found = {m.group(1).upper() for m in (_FIELD_SUFFIX.match(c) for c in df.columns) if m}
    return sorted(found)


def flatten_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten one level of struct columns: ``AAA.Close`` becomes ``AAA_Close``.

    A frame with one struct per ticker (as a nested reader produces) becomes the
    flat ``<ticker>_<field>`` layout; other columns pass through.
    """
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "struct":
            for inner in field.dataType.fields:
                parts = [p for p in (field.name, inner.name) if p]
                cols.append(F.col(f"`{field.name}`.`{inner.name}`").alias(sep.join(parts)))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def _resolve(columns: list[str], ticker: str, field: str, allow_bare: bool = False):
    """The first existing column for a ticker's field: ``<ticker>_<spelling>``, then,
    when only one ticker is requested, the bare ``<spelling>``; else NULL.

    Bare columns are refused when several tickers are requested, since one bare
    ``close`` column would otherwise feed every ticker the same values.
    """
    by_lower = {c.lower(): c for c in columns}
    candidates = [f"{ticker.lower()}_{spelling}" for spelling in SPELLINGS[field]]
    if allow_bare:
        candidates += SPELLINGS[field]
    for candidate in candidates:
        name = by_lower.get(candidate)
        if name is not None:
            return F.col(f"`{name}`").cast("string")
    return F.lit(None).cast("string")


def unpivot_quotes(df: DataFrame, tickers=None) -> DataFrame:
    """One raw text row per wide line and ticker; repeats kept, nothing filtered.

    Columns: batch_id, seq, fetched_at, date_text, symbol, open, high, low,
    close, adj_close, volume (all values as landed text).
    """
    tickers = wide_tickers(df) if tickers is None else sorted({t.strip().upper() for t in tickers})
    bare = len(tickers) == 1
    structs = [
        F.struct(F.lit(t).alias("symbol"), *[_resolve(df.columns, t, f, bare).alias(f) for f in FIELDS]) for t in tickers
    ]
    return df.select(
        "batch_id",
        "seq",
        "fetched_at",
        F.col("quote_ts").alias("date_text"),
        F.inline(F.array(*structs)),
    )


def coerce_numbers(long_text: DataFrame) -> DataFrame:
    """Text cells to numbers: decimals (scientific notation allowed) to double,
    volume to BIGINT when whole; junk, NaN and blanks to NULL."""
    prices = [f for f in FIELDS if f != "volume"]
    return long_text.select(
        *[c for c in long_text.columns if c not in FIELDS],
        *[parse_number(f).alias(f) for f in prices],
        whole_long(parse_number("volume")).alias("volume"),
    )


def _has_value(text_col):
    """A cell other than NULL, blank (white space only) or NaN (any case); junk still counts as present."""
    trimmed = strip_space(text_col)
    return text_col.isNotNull() & (trimmed != "") & (F.lower(trimmed) != "nan")


def clean_wide(df: DataFrame, tickers=None) -> DataFrame:
    """Clean wide frames into long bars, one per batch, ticker and trading day.

    Per batch: drop lines whose bar time does not parse; the adjusted-close
    fallback is judged on the text cells (before number parsing) per ticker
    and batch; then parse numbers, drop rows without a close and keep the
    lowest ``seq`` per batch, ticker and day.
    """
    long_text = unpivot_quotes(df, tickers)
    dated = long_text.withColumn("trade_date", parse_trade_date("date_text")).where(F.col("trade_date").isNotNull())
    numbers = coerce_numbers(dated.withColumn("_has_adj", _has_value(F.col("adj_close"))).drop("date_text"))
    kept = day_firsts(numbers, F.col("_has_adj"), ["open", "high", "low", "close", "adj_close", "volume"])
    return kept.select(*BAR_COLUMNS)
