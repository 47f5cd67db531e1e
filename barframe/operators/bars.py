"""Rolling daily bars up to weeks and months, and volume rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_bars(rows: DataFrame, period: str, name: str) -> DataFrame:
    """OHLCV per ticker and period start (``period`` is ``month`` or ``week``, weeks from Monday).

    open of the earliest row (NULL when that row has none), close of the latest,
    highest high, lowest low, summed volume; one aggregate, combined map-side.
    """
    start = F.trunc("trade_date", period).alias(name)
    return rows.groupBy("symbol", start).agg(
        F.count(F.lit(1)).alias("days"),
        F.min(F.struct("trade_date", "open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(F.struct("trade_date", "close"))["close"].alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )


def top_volume(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` tickers with the largest summed volume (ties by ticker)."""
    month = F.trunc("trade_date", "month").alias("month")
    totals = rows.groupBy(month, "symbol").agg(F.sum("volume").cast("bigint").alias("total_volume"))
    w = Window.partitionBy("month").orderBy(F.col("total_volume").desc_nulls_last(), F.col("symbol").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "symbol", "total_volume")
