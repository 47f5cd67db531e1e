"""Jobs over the type-2 price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barframe.operators import history
from barframe.operators.clean import clean_feed_ordered
from barframe.operators.history import versions_from_deliveries
from barframe.operators.merge import dedupe_stored
from barframe.plans.defaults import HISTORY_INSTANT, LOAD_RUN_TS
from barframe.schemas import STOCK_SNAPSHOT
from barframe.session import run_folder
from barframe.sources import read_table
from barframe.sources.store import (
    MONTH_COL,
    create_if_absent,
    in_months,
    mark_ready,
    month_list,
    overwrite_months,
    read_partitioned,
    remove_own,
    replace_table,
    stage,
    with_month,
    with_month_schema,
)


def record_history(spark: SparkSession, target: str, source: DataFrame, run_ts: dt.datetime, stage_root: str) -> int:
    """Record ``source`` (one row per key) in the month-partitioned history at ``target``; the number of versions opened or closed.

    Only open versions can change, so only they are read against the source, and
    only the versions that close or open are staged. The months that these lie
    in are rewritten; every other month is left as it is.
    """
    table = spark.read.schema(with_month_schema(STOCK_SNAPSHOT)).parquet(target)
    columns, run = STOCK_SNAPSHOT.fieldNames(), F.lit(run_ts).cast("timestamp_ntz")
    after = history.snapshot(table.where(F.col("valid_to").isNull()).select(*columns), source, run_ts)
    changes = stage(after.where((F.col("valid_to") == run) | (F.col("valid_from") == run)), f"{stage_root}/changes")
    months = month_list(changes)
    if months:
        old = in_months(table, months).select(*columns)
        still_open = old.where(F.col("valid_to").isNull()).join(changes.select(*history.KEY).distinct(), history.KEY, "left_anti")
        kept = old.where(F.col("valid_to").isNotNull()).unionByName(still_open)
        overwrite_months(target, kept.unionByName(changes), "trade_date")
    count = changes.count()
    remove_own(spark, f"{stage_root}/changes")
    return count


def snapshot_price_history(
    spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, target: str | None = None
) -> DataFrame:
    """Record the stored prices in the history at ``run_ts``; return the whole history.

    A history table that is absent is written once, from the stored history and
    with these prices recorded; in an existing one only the months with new or
    closed versions are rewritten.
    """
    work = run_folder(spark, "history")
    target = target or f"{work}/stock_snapshot"
    prices = dedupe_stored(read_table(spark, base, "stock_prices"), cluster_by=None)
    first = history.snapshot(read_table(spark, base, "stock_snapshot"), prices, run_ts)
    if not create_if_absent(spark, target, first, "trade_date"):
        record_history(spark, target, prices, run_ts, f"{work}/staging")
    return read_partitioned(spark, target, STOCK_SNAPSHOT)


def history_as_of(spark: SparkSession, base: str, instant: dt.datetime = HISTORY_INSTANT) -> DataFrame:
    """The stored prices as the history saw them at ``instant``."""
    return history.as_of(read_table(spark, base, "stock_snapshot"), instant)


def history_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Each recorded correction: old and new close and volume per key and change time."""
    return history.change_log(read_table(spark, base, "stock_snapshot"))


def history_open_versions_check(spark: SparkSession, base: str) -> DataFrame:
    """Keys without exactly one open version, with overlaps, empty intervals or repeated ids."""
    return history.version_checks(read_table(spark, base, "stock_snapshot"))


def reconcile_prices_history(spark: SparkSession, base: str) -> DataFrame:
    """Keys where stored prices and the open history version disagree or exist on one side only."""
    prices = dedupe_stored(read_table(spark, base, "stock_prices"), cluster_by=None)
    return history.reconcile(prices, read_table(spark, base, "stock_snapshot"))


def rebuild_price_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rebuild the whole history from the landed deliveries, as if a snapshot had followed each of them.

    The stored history is not read: this is how to get one back that was lost,
    or that missed snapshots.
    """
    target = target or f"{run_folder(spark, 'history')}/stock_snapshot"
    versions = versions_from_deliveries(clean_feed_ordered(read_table(spark, base, "quote_feed")))
    replace_table(with_month(versions, "trade_date"), target, MONTH_COL)
    mark_ready(spark, target)
    return read_partitioned(spark, target, STOCK_SNAPSHOT)
