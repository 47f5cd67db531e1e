"""Type-2 history of stored prices: snapshot, time travel, change log and checks.

A version is a row with ``[valid_from, valid_to)``; ``valid_to`` NULL means
current. Only a change in the checked columns (close and volume) opens a
version; comparisons are NULL-safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barframe.operators.joins import bounded_broadcast
from barframe.schemas import STOCK_PRICES, STOCK_SNAPSHOT

KEY = ["symbol", "trade_date"]
PRICE_COLUMNS = STOCK_PRICES.fieldNames()
HISTORY_COLUMNS = STOCK_SNAPSHOT.fieldNames()


def _version_id(run_ts: dt.datetime):
    """Version id: MD5 of the key and the run instant, unique per key and run."""
    return F.md5(
        F.concat(F.col("symbol"), F.lit("-"), F.col("trade_date").cast("string"), F.lit("|"), F.lit(run_ts.isoformat(sep=" ")))
    )


def snapshot(history: DataFrame, source: DataFrame, run_ts: dt.datetime, check_cols=("close", "volume")) -> DataFrame:
    """The whole history after recording ``source`` (one row per key) at ``run_ts``.

    A key with no open version gets one. A key with an open version that
    differs from the source in a checked column has every open version closed
    at ``run_ts`` and gets a new one. Every other row is unchanged; keys missing
    from the source stay open. Running again with the same ``run_ts`` adds
    nothing.

    Only open versions can change, so only they meet the source: both are
    lined up under their key by one window, which decides the key's fate. An
    open version then emits itself, closed if it changed, and the source row
    emits the new version, if one is due. Closed versions, which grow with every
    correction, pass through without a shuffle.
    """
    run, is_new = F.lit(run_ts).cast("timestamp_ntz"), F.col("_new")
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    opened = history.where(F.col("valid_to").isNull()).select(*HISTORY_COLUMNS, F.lit(False).alias("_new"))
    fresh = source.select(*PRICE_COLUMNS, F.lit(True).alias("_new"))
    w = Window.partitionBy(*KEY)
    has_key = F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()
    offered = F.when(has_key, F.max(F.when(is_new, F.struct(*check_cols))).over(w))
    rows = opened.unionByName(fresh, allowMissingColumns=True).withColumn("_offered", offered)
    differs = ~is_new & F.col("_offered").isNotNull() & ~F.struct(*check_cols).eqNullSafe(F.col("_offered"))
    rows = rows.select("*", F.max(differs).over(w).alias("_changed"), F.max(~is_new).over(w).alias("_has_open"))
    rows = rows.where(~is_new | F.col("_changed") | ~F.col("_has_open")).select(
        *PRICE_COLUMNS,
        F.when(is_new, _version_id(run_ts)).otherwise(F.col("scd_id")).alias("scd_id"),
        F.when(is_new, run).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(is_new, run).otherwise(F.col("valid_from")).alias("valid_from"),
        F.when(~is_new & F.col("_changed"), run).alias("valid_to"),
    )
    return closed.unionByName(rows)


def as_of(history: DataFrame, instant: dt.datetime, keep_load_ts: bool = False) -> DataFrame:
    """Price columns of the versions valid at ``instant`` (half-open intervals).

    ``load_ts`` is dropped unless ``keep_load_ts``; keeping it lets the rows
    stand in for stored prices.
    """
    t = F.lit(instant).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(valid).select(*[c for c in PRICE_COLUMNS if keep_load_ts or c != "load_ts"])


def change_log(history: DataFrame) -> DataFrame:
    """Each closed version paired with the version of the same key starting when it ended."""
    closed = history.where(F.col("valid_to").isNotNull()).select(
        *KEY,
        F.col("valid_to").alias("changed_at"),
        F.col("close").alias("old_close"),
        F.col("volume").alias("old_volume"),
    )
    successors = history.select(
        *KEY,
        F.col("valid_from").alias("changed_at"),
        F.col("close").alias("new_close"),
        F.col("volume").alias("new_volume"),
    )
    return closed.join(successors, [*KEY, "changed_at"]).select(
        "symbol", "trade_date", "changed_at", "old_close", "new_close", "old_volume", "new_volume"
    )


def version_checks(history: DataFrame) -> DataFrame:
    """Keys whose versions are inconsistent: not exactly one open version,
    overlapping intervals, empty or inverted intervals, or a repeated version id.

    Overlapping pairs are counted by a sweep, not by pairing versions: each
    non-empty interval contributes a start (+1) and, when closed, an end (-1);
    ordered by time with ends first (intervals are half-open), the number of
    intervals already open at each start is the number of earlier versions it
    overlaps. Repeated ids are counted over the whole table by a grouped count;
    only the repeated ones are joined back.
    """
    good = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    starts = history.where(good).select(*KEY, F.col("valid_from").alias("_t"), F.lit(1).alias("_kind"), F.lit(1).alias("_delta"))
    ends = history.where(good & F.col("valid_to").isNotNull()).select(
        *KEY, F.col("valid_to").alias("_t"), F.lit(0).alias("_kind"), F.lit(-1).alias("_delta")
    )
    events = starts.unionByName(ends)
    w = Window.partitionBy(*KEY).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    active = F.coalesce(F.sum("_delta").over(w), F.lit(0))
    overlaps = (
        events.withColumn("_active", active)
        .where(F.col("_kind") == 1)
        .groupBy(*KEY)
        .agg(F.sum("_active").cast("bigint").alias("overlaps"))
    )

    # Only ids held by several rows matter. They are few, so they are broadcast
    # (after a size check) and the history is never shuffled by id.
    id_counts = history.groupBy("scd_id").agg(F.count(F.lit(1)).alias("_id_rows"))
    repeated = bounded_broadcast(id_counts.where(F.col("_id_rows") > 1).select("scd_id", F.lit(True).alias("_repeated")))
    per_key = (
        history.join(repeated, "scd_id", "left")
        .groupBy(*KEY)
        .agg(
            F.count(F.when(F.col("valid_to").isNull(), True)).alias("open_versions"),
            F.count(F.when(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")), True)).alias("bad_intervals"),
            F.count(F.when(F.col("_repeated"), True)).alias("repeated_ids"),
        )
    )
    out = per_key.join(overlaps, KEY, "left").withColumn("overlaps", F.coalesce("overlaps", F.lit(0)).cast("bigint"))
    flagged = (F.col("open_versions") != 1) | (F.col("overlaps") > 0) | (F.col("bad_intervals") > 0) | (F.col("repeated_ids") > 0)
    return out.where(flagged).select("symbol", "trade_date", "open_versions", "overlaps", "bad_intervals", "repeated_ids")


def current_versions(history: DataFrame) -> DataFrame:
    """One open version per key: the latest ``valid_from``, then the larger close."""
    opened = history.where(F.col("valid_to").isNull())
    best = F.max(F.struct("valid_from", "close", "volume")).alias("_v")
    return opened.groupBy(*KEY).agg(best).select(*KEY, F.col("_v.close").alias("close"), F.col("_v.volume").alias("volume"))


def reconcile(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Keys where stored prices and open history disagree in close or volume, or exist on one side."""
    p = prices.select(*KEY, F.col("close").alias("price_close"), F.col("volume").alias("price_volume"), F.lit(True).alias("_p"))
    h = current_versions(history).select(
        *KEY, F.col("close").alias("history_close"), F.col("volume").alias("history_volume"), F.lit(True).alias("_h")
    )
    j = p.join(h, KEY, "full_outer")
    issue = (
        F.when(F.col("_h").isNull(), F.lit("MISSING_IN_HISTORY"))
        .when(F.col("_p").isNull(), F.lit("MISSING_IN_PRICES"))
        .when(
            ~(F.col("price_close").eqNullSafe(F.col("history_close")) & F.col("price_volume").eqNullSafe(F.col("history_volume"))),
            F.lit("CHANGED"),
        )
    )
    return j.select(
        "symbol", "trade_date", issue.alias("issue"), "price_close", "history_close", "price_volume", "history_volume"
    ).where(F.col("issue").isNotNull())


def versions_from_deliveries(bars: DataFrame, check_cols=("close", "volume")) -> DataFrame:
    """The history that a snapshot after every delivery would have left, in one pass.

    ``bars`` are clean bars with ``batch_id`` and ``fetched_at``; of batches
    fetched at the same instant the one with the greatest id counts. A key's
    deliveries are lined up by fetch time, and each that differs from the one
    before in a checked column (NULL equal to NULL) opens a version, which ends
    where the next one begins. A key's window holds one row per delivery of one
    trading day, so a ticker delivered very often is spread over its days.
    """
    values = [c for c in PRICE_COLUMNS if c not in (*KEY, "load_ts")]
    latest = F.max(F.struct("batch_id", *values)).alias("_row")
    rows = bars.groupBy(*KEY, "fetched_at").agg(latest).select(*KEY, "fetched_at", *[F.col(f"_row.{c}").alias(c) for c in values])
    order = Window.partitionBy(*KEY).orderBy("fetched_at")
    checked = F.struct(*check_cols)
    opened = rows.withColumn("_before", F.lag(checked).over(order)).where(~checked.eqNullSafe(F.col("_before")) | F.col("_before").isNull())
    start = F.col("fetched_at")
    return opened.select(
        *[start.alias(c) if c == "load_ts" else F.col(c) for c in PRICE_COLUMNS],
        F.md5(F.concat("symbol", F.lit("-"), F.col("trade_date").cast("string"), F.lit("|"), start.cast("string"))).alias("scd_id"),
        start.alias("updated_at"),
        start.alias("valid_from"),
        F.lead("fetched_at").over(order).alias("valid_to"),
    )
