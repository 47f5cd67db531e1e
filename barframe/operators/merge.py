"""Keyed merges: latest delivery per key, upsert, and running totals.

A merge never loops over batches. Applying deliveries one after another, each
replacing the stored values of the keys it names, leaves every key with the
values of its latest delivery. So a load of many batches is one aggregate
(latest delivery per key, combined map-side) followed by one full outer join
with the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order, values) -> DataFrame:
    """Per key, the ``values`` of the row that is greatest by ``order`` (a list of columns).

    Implemented as ``max(struct(order..., values...))``: an ordinary aggregate
    that Spark pre-aggregates before the shuffle, so a key delivered many times
    costs one row per map task, not one per delivery. NULLs order first, so a
    non-NULL order value beats a NULL one.
    """
    keys, order, values = list(keys), list(order), list(values)
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def dedupe_stored(prices: DataFrame, require=None, keys=("symbol", "trade_date"), cluster_by: str | None = "symbol") -> DataFrame:
    """One stored price row per key: the latest ``load_ts``, then the larger close.

    ``require`` names columns that must be non-NULL; rows failing it are
    removed before choosing, so another copy of the key can stand in.

    With ``cluster_by`` the rows are hash-partitioned by that column (the
    ticker) before choosing. Per-ticker windows that follow then reuse this
    partitioning and its sort, so dedupe plus indicators cost one exchange.
    Stored keys repeat rarely, so little is lost by combining after the
    exchange rather than before it.
    """
    if cluster_by:
        prices = prices.repartition(cluster_by)
    if require:
        for c in [require] if isinstance(require, str) else require:
            prices = prices.where(F.col(c).isNotNull())
    cols = [c for c in prices.columns if c not in keys]
    order = ["load_ts", "close"]
    tie_break = [c for c in ["volume", "adj_close", "open", "high", "low"] if c in cols]
    best = F.max(
        F.struct(
            *[F.col(c).alias(f"_o_{c}") for c in order + tie_break],
            *[F.col(c) for c in cols],
        )
    )
    out = prices.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*[F.col(c) for c in prices.columns if c in keys] + [F.col(f"_best.{c}").alias(c) for c in cols]).select(
        *prices.columns
    )


def upsert(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; both have the target's columns.

    A target row whose key appears in ``source`` takes every non-key value of
    the source row (NULLs included); every target row with that key does, so
    a key stored twice stays twice. Source keys absent from the target are
    inserted. Nothing is deleted. ``source`` must hold each key once.
    """
    keys = list(keys)
    values = [c for c in target.columns if c not in keys]
    incoming = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_hit"))
    joined = target.join(incoming, keys, "full_outer")
    hit = F.col("_hit").isNotNull()
    return joined.select(
        *[F.col(c) if c in keys else F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in target.columns]
    )


def running_total(df: DataFrame, order, value: str, bucket: str, out: str) -> DataFrame:
    """Cumulative sum of ``value`` in ``order``, computed in two partitioned levels.

    Rows are grouped into ordered ``bucket`` values (for example a fetch date,
    whose count is bounded by the calendar). Bucket totals get a cumulative sum
    over the small bucket table; each bucket's rows then add their own running
    sum, partitioned by bucket, so no single task sees every row. Rows must be
    ordered by ``bucket`` before ``order``.
    """
    order = list(order)
    per_bucket = df.groupBy(bucket).agg(F.sum(value).alias("_bucket_sum"))
    offsets = per_bucket.select(
        F.col(bucket).alias("_b"),
        (F.sum("_bucket_sum").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    inner = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = df.withColumn("_within", F.sum(value).over(inner))
    return (
        within.join(offsets, within[bucket].eqNullSafe(offsets["_b"]))
        .withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_within"))
        .drop("_within", "_offset", "_b")
    )


def upsert_newer(target: DataFrame, source: DataFrame, keys, lineage) -> DataFrame:
    """Like :func:`upsert`, but a source row replaces a target row only when its
    ``lineage`` columns (for example fetch time and batch id) are not older.

    Target rows with NULL lineage (loaded before lineage was kept) are always
    replaced. Because the newest delivery wins whatever the order of arrival,
    merging the same rows twice, or out of order, gives the same table.
    """
    keys, lineage = list(keys), list(lineage)
    values = [c for c in target.columns if c not in keys]
    incoming = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_hit"))
    joined = target.join(incoming, keys, "full_outer")
    old = F.struct(*[F.col(c) for c in lineage])
    new = F.struct(*[F.col(f"_new_{c}") for c in lineage])
    take = F.col("_hit").isNotNull() & (F.col(lineage[0]).isNull() | (new >= old))
    return joined.select(
        *[F.col(c) if c in keys else F.when(take, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in target.columns]
    )
