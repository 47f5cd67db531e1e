"""Join helpers: broadcasting only what is proven small, and key-set filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by hint. A ticker list or
# a list of touched months stays far below it; anything above is left to a
# shuffle join (and to adaptive execution, which measures sizes at run time).
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``small`` for broadcast only after checking that it has at most ``limit`` rows.

    The check runs a count over ``small`` alone (a watchlist or a key list),
    never over the large side of the join.
    """
    rows = small.count()
    return F.broadcast(small) if rows <= limit else small


def restrict(df: DataFrame, watchlist: DataFrame, col: str = "symbol") -> DataFrame:
    """Rows of ``df`` whose ``col`` is in the watchlist; a ticker named twice never doubles rows."""
    keys = watchlist.select(F.col("symbol").alias(col)).distinct()
    return df.join(bounded_broadcast(keys), col, "left_semi").select(*df.columns)
