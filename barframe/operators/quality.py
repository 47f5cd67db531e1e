"""Data checks: NULLs in required columns, repeated keys, bar sanity, gaps and staleness.

Each check is one aggregation pass that returns failing rows or counts, so a
check over a large table never brings the table to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASS = "PASS"
FAIL = "FAIL"
STOP_EMPTY = "STOP_EMPTY"


def _stack(pairs, names):
    """Unpivot a one-row frame of ``(label..., value)`` tuples with ``stack``."""
    args = ", ".join(
        ", ".join([*(f"'{part}'" for part in labels), f"`{value}`"]) for *labels, value in pairs
    )
    return f"stack({len(pairs)}, {args}) as ({', '.join(names)})"


def null_counts(df: DataFrame, table: str, columns) -> DataFrame:
    """One row per column: ``(table_name, column_name, failures)`` with failures = NULL rows."""
    columns = list(columns)
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), True)).alias(f"_n_{c}") for c in columns])
    return counts.selectExpr(_stack([(table, c, f"_n_{c}") for c in columns], ["table_name", "column_name", "failures"]))


def repeated_keys(df: DataFrame, keys, distinct_of: str | None = None) -> DataFrame:
    """Keys held by two or more rows: ``copies`` and optionally distinct non-NULL values of a column."""
    aggs = [F.count(F.lit(1)).alias("copies")]
    if distinct_of:
        aggs.append(F.countDistinct(distinct_of).alias(f"distinct_{distinct_of}s"))
    return df.groupBy(*keys).agg(*aggs).where(F.col("copies") > 1)


def indicator_tests(ind: DataFrame, not_null=("trade_date", "symbol", "ma_20", "rsi_14"), key=("symbol", "trade_date")) -> DataFrame:
    """The indicator table's data tests, one row per check with PASS or FAIL.

    Four not-NULL checks and one uniqueness check on the key, computed in one
    pass: rows are grouped by key (already clustered that way after the
    indicator windows), then the groups are summed.
    """
    not_null, key = list(not_null), list(key)
    per_key = ind.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), True)).alias(f"_null_{c}") for c in not_null],
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).cast("bigint").alias(f"_null_{c}") for c in not_null],
        F.count(F.when(F.col("_rows") > 1, True)).alias("_dupes"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("_total"),
    )
    pairs = [("not_null", c, f"_null_{c}") for c in not_null] + [("unique", ",".join(key), "_dupes")]
    checks = totals.selectExpr(_stack(pairs, ["check_name", "check_column", "failures"]), "_total")
    status = F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.lit(FAIL))
    return checks.select("check_name", "check_column", F.col("failures").cast("bigint"), status.alias("status"), "_total")


def quality_gate(tests: DataFrame) -> DataFrame:
    """One verdict row from the indicator tests: STOP_EMPTY, FAIL or PASS."""
    summary = tests.agg(
        F.max("_total").alias("rows"),
        F.count(F.when(F.col("failures") > 0, True)).alias("failed_checks"),
    )
    verdict = (
        F.when(F.col("rows") == 0, F.lit(STOP_EMPTY))
        .when(F.col("failed_checks") > 0, F.lit(FAIL))
        .otherwise(F.lit(PASS))
    )
    return summary.select(F.col("rows").cast("bigint"), F.col("failed_checks").cast("bigint"), verdict.alias("verdict"))


def ohlc_violations(prices: DataFrame) -> DataFrame:
    """Stored rows breaking a bar rule, first rule that applies; a NULL value never breaks one."""
    prices_cols = ["open", "high", "low", "close", "adj_close"]

    def known(cond):
        return F.coalesce(cond, F.lit(False))

    non_positive = F.lit(False)
    for c in prices_cols:
        non_positive = non_positive | known(F.col(c) <= 0)
    high_low = known(F.col("high") < F.col("open")) | known(F.col("high") < F.col("close")) | known(F.col("high") < F.col("low"))
    low_high = known(F.col("low") > F.col("open")) | known(F.col("low") > F.col("close"))
    rule = (
        F.when(non_positive, F.lit("NON_POSITIVE"))
        .when(high_low, F.lit("HIGH_TOO_LOW"))
        .when(low_high, F.lit("LOW_TOO_HIGH"))
        .when(known(F.col("volume") < 0), F.lit("NEGATIVE_VOLUME"))
    )
    return prices.select("symbol", "trade_date", "load_ts", rule.alias("rule")).where(F.col("rule").isNotNull())


def weekdays_between(start, end):
    """Monday-to-Friday dates strictly between two dates, by arithmetic (no date lists)."""
    n = F.datediff(end, start) - 1
    first = F.date_add(start, 1)
    # Position of the first day in the week, Monday = 0 ... Sunday = 6.
    m = (F.dayofweek(first) + 5) % 7

    def weekdays_before(x):
        # Weekdays among week positions [0, x).
        return F.floor(x / 7) * 5 + F.least(x % 7, F.lit(5))

    count = F.floor(n / 7) * 5 + weekdays_before(m + n % 7) - weekdays_before(m)
    return F.when(n > 0, count).otherwise(F.lit(0)).cast("int")


def series_gaps(prices: DataFrame, min_weekdays: int = 2) -> DataFrame:
    """Holes of at least ``min_weekdays`` missing weekdays between consecutive stored closes."""
    dates = prices.where(F.col("close").isNotNull()).select("symbol", "trade_date").distinct()
    w = Window.partitionBy("symbol").orderBy("trade_date")
    pairs = dates.select("symbol", F.col("trade_date").alias("gap_start"), F.lead("trade_date", 1).over(w).alias("gap_end"))
    pairs = pairs.where(F.col("gap_end").isNotNull()).withColumn(
        "missing_weekdays", weekdays_between(F.col("gap_start"), F.col("gap_end"))
    )
    return pairs.where(F.col("missing_weekdays") >= min_weekdays)


def stale_symbols(prices: DataFrame, watchlist: DataFrame, as_of: dt.date, max_days: int = 5) -> DataFrame:
    """Watched tickers whose latest stored close is more than ``max_days`` before ``as_of``, or missing."""
    last = prices.where(F.col("close").isNotNull()).groupBy("symbol").agg(F.max("trade_date").alias("last_date"))
    out = watchlist.select("symbol").distinct().join(last, "symbol", "left")
    days = F.datediff(F.lit(as_of), F.col("last_date"))
    return out.where(F.col("last_date").isNull() | (days > max_days)).select(
        "symbol", "last_date", days.cast("int").alias("days_stale")
    )


class QualityGateError(RuntimeError):
    """Raised when the indicator tests fail or find no rows."""


def require_pass(gate: DataFrame) -> str:
    """Return the verdict of a one-row gate, raising unless it is PASS."""
    verdict = gate.first().verdict
    if verdict != PASS:
        raise QualityGateError(f"quality gate verdict: {verdict}")
    return verdict
