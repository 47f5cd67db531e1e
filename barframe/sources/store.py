"""Writing job output: replace, reload, stage and merge into Parquet tables.

Plain Parquet has no ``MERGE``. A merge here computes the new content of the
partitions it touches, writes that to a staged copy beside the table, and then
overwrites just those partitions from it (dynamic partition overwrite). The
staged copy goes only after the overwrite has succeeded. If a run stops in
between, the next one repeats the overwrite (:func:`finish_overwrites`) before
it reads the table, so no row is lost. Tables that merge are partitioned by
month, so a daily load rewrites a few months, not the whole history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barframe.session import work_dir

MONTH_COL = "month"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staged copies only)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def replace_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace a table in full (truncate-and-reload in one write).

    A partitioned write is first rebalanced on its partition columns: adaptive
    execution clusters rows by partition folder (few files per folder) but
    splits a folder too large for one task and merges small ones. The overwrite
    is static, so partitions that ``df`` does not have go too.
    """
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*cols).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by=None, replace: bool = False) -> bool:
    """Create an empty typed table at ``path`` unless it was created before; True if created.

    With ``replace`` the table is recreated empty even when it exists.
    """
    if is_ready(spark, path) and not replace:
        return False
    replace_table(spark.createDataFrame([], schema), path, partition_by)
    mark_ready(spark, path)
    return True


def create_named_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Create the schema of ``<schema>.<table>`` if absent, and the table, empty and stored at ``path``, in place of any old one.

    ``path`` must be a folder of this run: files of the old table stay where they are, unnamed.
    """
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{work_dir(spark)}/{database}.db'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of it, cutting the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn(MONTH_COL, F.trunc(F.col(date_col), "month"))


def ready_marker(path: str) -> str:
    """Empty file recording that the table at ``path`` was created.

    A table's own ``_SUCCESS`` file cannot serve: partition overwrites replace
    the table's folders and do not keep it. The marker sits beside the table,
    not inside it, so table scans never see it.
    """
    return f"{path.rstrip('/')}.ready"


def is_ready(spark: SparkSession, path: str) -> bool:
    return exists(spark, ready_marker(path))


def mark_ready(spark: SparkSession, path: str) -> None:
    """Create the marker (written only after the table write has committed)."""
    fs, hpath = _fs(spark, ready_marker(path))
    fs.create(hpath, True).close()


def _file_order(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Sort rows inside each task (no shuffle), so that every file has tight ticker ranges for row-group skipping.

    The partition column comes first: a partitioned write sorts by it, and keeps
    the rows' order only if they have it already.
    """
    day = next((c for c in ("trade_date", "ts") if c in df.columns), None)
    if "symbol" not in df.columns or day is None:
        return df
    return df.sortWithinPartitions(*([partition_by] if partition_by else []), "symbol", day)


def _pending(path: str) -> str:
    return f"{path.rstrip('/')}.pending"


def _put(staged: DataFrame, path: str, partition_by: str | None) -> None:
    writer = _file_order(staged, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.parquet(path)


def overwrite_parts(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the partitions that ``rows`` has (the whole table without ``partition_by``); others stay.

    ``rows`` may be computed from the table itself.
    """
    spark = rows.sparkSession
    folder = f"{_pending(path)}/{uuid.uuid4().hex[:12]}"
    _put(stage(rows.hint("rebalance", partition_by) if partition_by else rows, folder), path, partition_by)
    remove_own(spark, folder)


def finish_overwrites(spark: SparkSession, path: str, partition_by: str | None = None) -> int:
    """Repeat overwrites of the table at ``path`` that an earlier run staged in full but did not finish; their number.

    Call it before reading a table that is about to be merged into. The old run's
    copy stays where it is, with a marker that it was applied.
    """
    fs, folder = _fs(spark, _pending(path))
    names = [f.getPath().toString() for f in fs.listStatus(folder) if f.isDirectory()] if fs.exists(folder) else []
    todo = [n for n in names if is_complete(spark, n) and not exists(spark, f"{n}.applied")]
    for name in todo:
        _put(spark.read.parquet(name), path, partition_by)
        marker_fs, marker = _fs(spark, f"{name}.applied")
        marker_fs.create(marker, True).close()
    return len(todo)


def create_if_absent(spark: SparkSession, path: str, seed: DataFrame, date_col: str) -> bool:
    """Create a month-partitioned table from ``seed`` unless it was created before; True if created.

    The table is written first and marked ready afterwards, so a crash in
    between only repeats the creation. An existing table is repaired first if
    an earlier run stopped while writing to it.
    """
    if is_ready(spark, path):
        finish_overwrites(spark, path, MONTH_COL)
        return False
    rows = with_month(seed, date_col).hint("rebalance", MONTH_COL)
    _file_order(rows, MONTH_COL).write.mode("overwrite").partitionBy(MONTH_COL).parquet(path)
    mark_ready(spark, path)
    return True


def with_month_schema(schema: StructType) -> StructType:
    """``schema`` plus the month partition column."""
    return StructType(list(schema.fields) + [StructField(MONTH_COL, DateType(), True)])


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a month-partitioned table, returning its declared columns (month dropped)."""
    return spark.read.schema(with_month_schema(schema)).parquet(path).select(*schema.fieldNames())


def month_list(df: DataFrame, date_col: str = "trade_date") -> list:
    """The distinct months of ``date_col`` in ``df``, brought to the driver.

    The list is bounded by the calendar (twelve per year of data), so it is
    safe to collect; used as a literal ``IN`` filter it prunes partitions at
    planning time.
    """
    rows = df.select(F.trunc(F.col(date_col), "month").alias(MONTH_COL)).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def in_months(df: DataFrame, months: list) -> DataFrame:
    """Rows of a month-partitioned scan in ``months`` (a partition filter)."""
    return df.where(F.col(MONTH_COL).isin(months)) if months else df.limit(0)


def overwrite_months(path: str, rows: DataFrame, date_col: str) -> None:
    """Replace the months present in ``rows`` with ``rows``; other months are untouched."""
    overwrite_parts(with_month(rows, date_col), path, MONTH_COL)
