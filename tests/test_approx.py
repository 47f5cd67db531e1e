import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from barframe.operators import deliveries


def _lines(spark, n_keys, copies=2):
    fetched = dt.datetime(2025, 3, 1, 18)
    rows = [
        (fetched, f"S{k % 97}", dt.date(2024, 1, 1) + dt.timedelta(days=k // 97))
        for k in range(n_keys)
        for _ in range(copies)
    ]
    rows.append((fetched, None, dt.date(2024, 1, 1)))
    return spark.createDataFrame(rows, "fetched_at timestamp_ntz, symbol string, trade_date date")


def test_distinct_keys_exact_and_sketch(spark):
    lines = _lines(spark, 5000)
    exact = deliveries.distinct_keys_per_fetch_date(lines).first()
    assert (exact.lines, exact.distinct_keys) == (10000, 5000)
    sketch = deliveries.distinct_keys_per_fetch_date(lines, rsd=0.01).first()
    assert sketch.lines == 10000
    assert abs(sketch.distinct_keys - 5000) <= 0.05 * 5000
    assert lines.where(F.col("symbol").isNull()).count() == 1
