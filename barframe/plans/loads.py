"""Load jobs: clean landed deliveries and merge them into the stored price table.

The price table lives at ``target`` (month-partitioned Parquet). When it is
absent it is created from the stored prices in ``base``. Every load merges the
latest clean delivery of each key, in fetch order, with one aggregate and one
join, and rewrites only the months it touches.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barframe.functions import normalize_symbol, parse_trade_date
from barframe.operators import clean, deliveries, wide
from barframe.operators.joins import bounded_broadcast
from barframe.operators.merge import latest_per_key, upsert
from barframe.operators.shaping import concat_quotes, lookback, sort_series
from barframe.operators.watchlists import INGEST_KIND, watched
from barframe.plans.defaults import (
    FAULTY_END,
    FAULTY_START,
    LANDED_AS_OF,
    LOAD_RUN_TS,
    LOOKBACK_DAYS,
    MONTHLY_FIRST,
    MONTHLY_RUNS,
    WIDE_TICKERS,
    WITHDRAW_RUN_TS,
)
from barframe.schemas import PRICE_KEY, PRICE_VALUE_COLUMNS, STOCK_PRICES
from barframe.session import run_folder, work_dir
from barframe.sources import read_table
from barframe.sources.landed import read_landed
from barframe.sources.store import (
    MONTH_COL,
    create_if_absent,
    create_named_table,
    ensure_table,
    exists,
    in_months,
    is_ready,
    month_list,
    overwrite_months,
    read_partitioned,
    remove_own,
    stage,
    with_month_schema,
)
from barframe.sources.tables import read_wide, table_path


log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    table: DataFrame
    rows_loaded: int
    total_rows: int


DELIVERY_ORDER = ("fetched_at", "batch_id")
LOADED_BATCHES = "kind string, batch_id long, fetched_at timestamp_ntz, loaded_at timestamp_ntz"
LOADS = "loaded_at timestamp_ntz, rows_loaded long, total_rows long"


def latest_deliveries(bars: DataFrame, run_ts: dt.datetime, order=DELIVERY_ORDER) -> DataFrame:
    """Per (symbol, trade_date), the clean values of the latest delivery, stamped ``run_ts``.

    ``bars`` carry the ``order`` columns; by default later fetches win, then
    larger batch ids.
    """
    latest = latest_per_key(bars, PRICE_KEY, order, PRICE_VALUE_COLUMNS)
    return latest.select(
        *[F.col(f.name) for f in STOCK_PRICES.fields if f.name != "load_ts"],
        F.lit(run_ts).cast("timestamp_ntz").alias("load_ts"),
    )


def merge_prices(spark: SparkSession, target: str, source: DataFrame, stage_root: str) -> None:
    """Upsert ``source`` (stored-price rows, one per key) into the table at ``target``.

    Only months named by ``source`` are read and rewritten; the month list is
    a literal partition filter, so untouched months are never scanned.
    """
    source = stage(source, f"{stage_root}/incoming")
    months = month_list(source)
    stored = spark.read.schema(with_month_schema(STOCK_PRICES)).parquet(target)
    affected = in_months(stored, months).select(*STOCK_PRICES.fieldNames())
    merged = upsert(affected, source, PRICE_KEY)
    overwrite_months(target, merged, "trade_date")
    remove_own(spark, f"{stage_root}/incoming")


def load_into_prices(
    spark: SparkSession,
    base: str,
    bars: DataFrame,
    run_ts: dt.datetime,
    target: str | None = None,
    replace: bool = False,
    order=DELIVERY_ORDER,
) -> LoadResult:
    """Create the price table if absent, merge clean ``bars`` (with fetch order) into it, report counts.

    A new table is written once, from the stored prices with ``bars`` merged in.

    With ``replace`` the table is recreated empty first, so only this load's
    rows remain (a run that refetches its whole lookback every day); by default
    earlier loads are kept, which is what the merge is for.
    """
    work = run_folder(spark, "load")
    target = target or f"{work}/stock_prices"
    if replace:
        ensure_table(spark, target, with_month_schema(STOCK_PRICES), MONTH_COL, replace=True)
    # Clean rows are counted while the merge runs, not by a second pass.
    loaded = Observation("rows_loaded")
    source = latest_deliveries(bars.observe(loaded, F.count(F.lit(1)).alias("rows")), run_ts, order)
    stored = read_table(spark, base, "stock_prices").select(*STOCK_PRICES.fieldNames())
    if replace or not create_if_absent(spark, target, upsert(stored, source, PRICE_KEY), "trade_date"):
        merge_prices(spark, target, source, f"{work}/staging")
    table = read_partitioned(spark, target, STOCK_PRICES)
    result = LoadResult(table, int(loaded.get.get("rows", 0)), table.count())
    report_load(spark, target, run_ts, result)
    return result


def report_load(spark: SparkSession, target: str, run_ts: dt.datetime, result: LoadResult) -> None:
    """Log a load's counts and add them to the table's list of loads."""
    log.info("%s: %d rows loaded, %d rows in all", target, result.rows_loaded, result.total_rows)
    row = spark.createDataFrame([(run_ts, result.rows_loaded, result.total_rows)], LOADS)
    row.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}_loads")


def past_loads(spark: SparkSession, target: str) -> DataFrame:
    """Every load into the price table at ``target``: when, rows loaded, and rows in all."""
    return _read_list(spark, f"{target.rstrip('/')}_loads", LOADS)


def _read_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def ingest_feed(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, target: str | None = None) -> LoadResult:
    feed = read_landed(spark, table_path(base, "quote_feed"))
    bars = clean.clean_feed_ordered(feed)
    return load_into_prices(spark, base, bars, run_ts, target)


def ingest_quote_feed(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, target: str | None = None) -> DataFrame:
    """Clean every landed long batch and merge them all, oldest first, into the price table.

    Returns the whole table after the load.
    """
    return ingest_feed(spark, base, run_ts, target).table


def latest_batches(feed: DataFrame) -> DataFrame:
    """Per watchlist, the id of its newest batch (latest fetch, then largest id)."""
    newest = feed.groupBy("list_id").agg(F.max(F.struct("fetched_at", "batch_id")).alias("_b"))
    return newest.select(F.col("_b.batch_id").alias("batch_id")).distinct()


def load_latest_batch(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, target: str | None = None) -> DataFrame:
    """The daily run: clean only each watchlist's newest batch, stage it, merge it, drop the stage."""
    work = run_folder(spark, "daily-load")
    feed = read_table(spark, base, "quote_feed")
    newest = feed.join(bounded_broadcast(latest_batches(feed)), "batch_id", "left_semi")
    bars = clean.clean_feed_ordered(newest)
    staged_path = f"{work}/staged_batch"
    staged = stage(bars, staged_path)
    result = load_into_prices(spark, base, staged, run_ts, target)
    remove_own(spark, staged_path)
    return result.table


def ingest_wide_batches(spark: SparkSession, base: str, run_ts: dt.datetime = LOAD_RUN_TS, target: str | None = None) -> DataFrame:
    """Clean every landed wide frame to long bars and merge them, oldest first, into the price table."""
    frames = read_wide(spark, base)
    bars = wide.clean_wide(frames, WIDE_TICKERS)
    fetch = frames.groupBy("batch_id").agg(F.max("fetched_at").alias("fetched_at"))
    return load_into_prices(spark, base, bars.join(fetch, "batch_id"), run_ts, target).table


def load_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per batch: lines delivered, clean rows, new keys, and stored rows after the load up to it."""
    work_dir(spark)  # the per-batch table is checkpointed into the shared folder
    feed = read_table(spark, base, "quote_feed")
    bars = clean.clean_feed_ordered(feed)
    return deliveries.load_summary(feed, bars, read_table(spark, base, "stock_prices"))


def load_new(
    spark: SparkSession,
    base: str,
    run_ts: dt.datetime,
    target: str,
    kinds=("long", "wide"),
    before: dt.datetime | None = None,
) -> LoadResult | None:
    """Clean and merge the batches that no earlier run has taken (only those fetched ``before`` a time, if given).

    Null if there are none.

    ``<target>_batches`` lists the batches taken. It is extended after the merge,
    so a run that stops in between is repeated with the same result. Without new
    batches only the batch ids and fetch times are read, and nothing is written.
    Deliveries fetched at the same instant apply long ones first.
    """
    sources = {"long": lambda: read_table(spark, base, "quote_feed"), "wide": lambda: read_wide(spark, base)}
    taken = _read_list(spark, f"{target.rstrip('/')}_batches", LOADED_BATCHES)
    start, bars, batches = F.lit(run_ts).cast("timestamp_ntz"), [], []
    for place, kind in enumerate(kinds):
        lines = sources[kind]()
        if before:
            lines = lines.where(F.col("fetched_at") < F.lit(before).cast("timestamp_ntz"))
        ids = lines.groupBy("batch_id").agg(F.max("fetched_at").alias("fetched_at"))
        ids = ids.join(taken.where(F.col("kind") == kind), "batch_id", "left_anti")
        ids = stage(ids, f"{run_folder(spark, 'new-batches')}/{kind}")
        oldest = ids.agg(F.min("fetched_at")).first()[0]
        if oldest is None:
            continue
        # The fetch time lets the scan skip files and row groups of earlier loads.
        lines = lines.where(F.col("fetched_at") >= F.lit(oldest)).join(bounded_broadcast(ids.select("batch_id")), "batch_id", "left_semi")
        if kind == "long":
            clean_bars = clean.clean_feed_ordered(lines)
        else:
            clean_bars = wide.clean_wide(lines, WIDE_TICKERS).join(bounded_broadcast(ids), "batch_id")
        bars.append(clean_bars.select(*PRICE_KEY, *PRICE_VALUE_COLUMNS, "fetched_at", F.lit(place).alias("kind"), "batch_id"))
        batches.append(ids.select(F.lit(kind).alias("kind"), "batch_id", "fetched_at", start.alias("loaded_at")))
    if not batches:
        create_if_absent(spark, target, read_table(spark, base, "stock_prices"), "trade_date")
        return None
    result = load_into_prices(spark, base, concat_quotes(bars), run_ts, target, order=("fetched_at", "kind", "batch_id"))
    concat_quotes(batches).coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}_batches")
    return result


def load_new_batches(
    spark: SparkSession, base: str, first: dt.date = MONTHLY_FIRST, runs: int = MONTHLY_RUNS, target: str | None = None
) -> DataFrame:
    """The recurring load, started at midnight on the first day of each month; returns the price table after the last run.

    Each run takes only deliveries, long and wide, that none has taken before.
    """
    target = target or f"{run_folder(spark, 'recurring-load')}/stock_prices"
    for k in range(runs):
        month = first.month - 1 + k
        start = dt.datetime(first.year + month // 12, month % 12 + 1, 1)
        load_new(spark, base, start, target, before=start)
    return read_partitioned(spark, target, STOCK_PRICES)


def reload_price_table(
    spark: SparkSession,
    base: str,
    as_of: dt.date = LANDED_AS_OF,
    days: int = LOOKBACK_DAYS,
    run_ts: dt.datetime = LOAD_RUN_TS,
    table: str = "raw.stock_prices",
) -> DataFrame:
    """Recreate the named price table and fill it with the last ``days`` days of every ingest ticker.

    The schema is created if absent. Only lines of these tickers and days are
    cleaned, so what lies outside them has no say in the adjusted-close
    fallback. The clean rows are staged, merged into the empty table, counted,
    and the stage is dropped. Nothing that the table held before is left, even
    if no line is taken.
    """
    work = run_folder(spark, "reload")
    feed = read_table(spark, base, "quote_feed")
    lists = read_table(spark, base, "symbol_lists")
    tickers = watched(lists, INGEST_KIND).select(F.col("symbol").alias("_ticker"))
    wanted = lookback(feed.withColumn("trade_date", parse_trade_date("quote_ts")), as_of, days, as_of).drop("trade_date")
    wanted = wanted.withColumn("_ticker", normalize_symbol("symbol")).join(bounded_broadcast(tickers), "_ticker", "left_semi")
    staged = stage(clean.clean_feed_ordered(wanted.select(feed.columns)), f"{work}/staged")
    create_named_table(spark, table, f"{work}/stock_prices", STOCK_PRICES)
    rows = latest_deliveries(staged, run_ts)
    sort_series(rows.repartition("symbol"), within_partitions=True).write.insertInto(table)
    result = LoadResult(spark.table(table), staged.count(), spark.table(table).count())
    report_load(spark, f"{work}/stock_prices", run_ts, result)
    remove_own(spark, f"{work}/staged")
    return result.table


def withdraw(spark: SparkSession, base: str, batches: DataFrame, run_ts: dt.datetime, target: str) -> int:
    """Take long deliveries back out of the price table at ``target``; the number of keys that change.

    ``batches`` has their ``batch_id``. A key whose latest clean row is theirs
    takes the latest row of the other deliveries, stamped ``run_ts``, or gets its
    first stored rows back if there is no other. They join the lists of withdrawn
    and of taken batches, so later loads leave them alone and withdrawing them
    again does nothing.
    """
    gone_path = f"{target.rstrip('/')}_withdrawn"
    gone = _read_list(spark, gone_path, "batch_id long, withdrawn_at timestamp_ntz")
    now = F.lit(run_ts).cast("timestamp_ntz")
    new = stage(batches.select("batch_id").distinct().join(gone, "batch_id", "left_anti"), f"{run_folder(spark, 'withdraw')}/batches")
    if new.isEmpty():
        return 0
    work = run_folder(spark, "withdraw")
    feed = read_table(spark, base, "quote_feed")
    bars = clean.clean_feed_ordered(feed).join(bounded_broadcast(gone.select("batch_id").distinct()), "batch_id", "left_anti")
    bars = bars.join(bounded_broadcast(new.withColumn("_faulty", F.lit(True))), "batch_id", "left")
    row = F.struct(*DELIVERY_ORDER, *PRICE_VALUE_COLUMNS)
    keys = bars.groupBy(*PRICE_KEY).agg(
        F.max(F.when(F.col("_faulty"), F.struct(*DELIVERY_ORDER))).alias("faulty"), F.max(F.when(F.col("_faulty").isNull(), row)).alias("other")
    )
    latest = F.struct(*(F.col(f"other.{c}") for c in DELIVERY_ORDER))
    changed = stage(keys.where(F.col("faulty").isNotNull() & (F.col("other").isNull() | (F.col("faulty") > latest))), f"{work}/changed")
    months = month_list(changed)
    if months:
        columns = STOCK_PRICES.fieldNames()
        old = in_months(spark.read.schema(with_month_schema(STOCK_PRICES)).parquet(target), months).select(*columns)
        other = changed.where(F.col("other").isNotNull()).select(*PRICE_KEY, "other.*").withColumn("load_ts", now).select(*columns)
        alone = changed.where(F.col("other").isNull()).select(*PRICE_KEY)
        first = read_table(spark, base, "stock_prices").join(alone, PRICE_KEY, "left_semi").select(*columns)
        overwrite_months(target, upsert(old.join(alone, PRICE_KEY, "left_anti"), other, PRICE_KEY).unionByName(first), "trade_date")
    ids = feed.join(bounded_broadcast(new), "batch_id", "left_semi").groupBy("batch_id").agg(F.max("fetched_at").alias("fetched_at"))
    taken = _read_list(spark, f"{target.rstrip('/')}_batches", LOADED_BATCHES).where("kind = 'long'")
    ids = stage(ids.join(taken, "batch_id", "left_anti").select(F.lit("long").alias("kind"), "batch_id", "fetched_at", now.alias("loaded_at")), f"{work}/taken")
    ids.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}_batches")
    new.withColumn("withdrawn_at", now).coalesce(1).write.mode("append").parquet(gone_path)
    return changed.count()


def withdraw_deliveries(
    spark: SparkSession,
    base: str,
    start: dt.date = FAULTY_START,
    end: dt.date = FAULTY_END,
    run_ts: dt.datetime = WITHDRAW_RUN_TS,
    target: str | None = None,
) -> DataFrame:
    """Undo the deliveries fetched in ``[start, end)``; returns the price table, which is loaded first if it is new."""
    target = target or f"{run_folder(spark, 'withdraw')}/stock_prices"
    if not is_ready(spark, target):
        load_new(spark, base, LOAD_RUN_TS, target, kinds=("long",))
    create_if_absent(spark, target, read_table(spark, base, "stock_prices"), "trade_date")
    feed = read_table(spark, base, "quote_feed").where((F.col("fetched_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("fetched_at") < F.lit(end).cast("timestamp_ntz")))
    withdraw(spark, base, feed.select("batch_id"), run_ts, target)
    return read_partitioned(spark, target, STOCK_PRICES)
