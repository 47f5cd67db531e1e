"""Small shaping steps shared by the jobs: lookback windows, fixed projections,
load stamps, display order and unions of quote frames."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def lookback(df: DataFrame, as_of: dt.date, days: int = 365, end: dt.date | None = None, col: str = "trade_date") -> DataFrame:
    """Rows with ``col`` on or after ``as_of - days``; before ``end`` too when given.

    Loads bound both ends (they fetch up to, not including, the run date);
    training keeps later dates, so it passes no ``end``.
    """
    cond = F.col(col) >= F.date_sub(F.lit(as_of), days)
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end))
    return df.where(cond)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project to ``schema``: its columns, in its order, cast to its types; absent columns are NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def stamp(df: DataFrame, run_ts: dt.datetime, col: str = "load_ts") -> DataFrame:
    """Set the load timestamp of every row to ``run_ts``."""
    return df.withColumn(col, F.lit(run_ts).cast("timestamp_ntz"))


def sort_series(df: DataFrame, within_partitions: bool = False) -> DataFrame:
    """Order by ticker, then date: globally for display, or within partitions before a write
    (which keeps files sorted without a global range shuffle)."""
    if within_partitions:
        return df.sortWithinPartitions("symbol", "trade_date")
    return df.orderBy("symbol", "trade_date")


def concat_quotes(frames) -> DataFrame:
    """Bag union of quote frames by column name (columns missing from a frame are NULL)."""
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to combine")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
