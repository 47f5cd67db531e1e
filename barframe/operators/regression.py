"""One linear model over all tickers, learned from the indicator table.

The sums of feature products that least squares needs are added up in one
aggregate, so training reads every row but brings only a handful of numbers to
the driver, where the small system is solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Daily moves beyond this share of the close (splits, wrong closes) count as this much.
LARGEST_MOVE = 0.1
# Added to the diagonal for every training row; keeps nearly collinear features from taking huge weights.
RIDGE = 1e-4


def bounded(move: Column) -> Column:
    return F.greatest(F.least(move, F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE))


def features() -> dict[str, Column]:
    """What the model sees of a row, free of the ticker's price level."""
    close = F.col("close")
    return {
        "constant": F.lit(1.0),
        "above_average": bounded(close / F.when(F.col("ma_20") != 0, F.col("ma_20")) - 1) * 10,
        "momentum": bounded(F.col("price_momentum") / close) * 10,
        "rsi": (F.col("rsi_14") - 50) / 50,
    }


def with_next_close(indicators: DataFrame) -> DataFrame:
    """Indicator rows with the date and close of the ticker's next row, as far as a forecast can be made and checked."""
    series = Window.partitionBy("symbol").orderBy("trade_date")
    rows = indicators.withColumn("next_date", F.lead("trade_date").over(series)).withColumn("next_close", F.lead("close").over(series))
    return rows.where(F.col("next_date").isNotNull() & F.col("price_momentum").isNotNull() & (F.col("close") > 0))


def fit_next_move(rows: DataFrame) -> dict[str, float] | None:
    """Weight of each feature in the next day's relative move, by least squares over all ``rows``; null without rows."""
    names, columns = list(features()), list(features().values())
    move = bounded(F.col("next_close") / F.col("close") - 1)
    values = [F.coalesce(c, F.lit(0.0)) for c in columns] + [move]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(values))]
    wide = rows.select(*(v.alias(f"v{i}") for i, v in enumerate(values)))
    sums = wide.agg(F.count(F.lit(1)).alias("n"), *(F.sum(F.col(f"v{i}") * F.col(f"v{j}")).alias(f"s{i}_{j}") for i, j in pairs)).first()
    if not sums["n"]:
        return None
    product = np.array([[sums[f"s{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
    target = np.array([sums[f"s{i}_{len(names)}"] for i in range(len(names))])
    weights = np.linalg.solve(product + RIDGE * sums["n"] * np.eye(len(names)), target)
    return dict(zip(names, weights.tolist(), strict=True))


def predict_next_close(weights: dict[str, float]) -> Column:
    """The close moved by the weighted features; the forecast move is bounded like the ones learned from."""
    columns = features()
    move = sum((F.coalesce(columns[name], F.lit(0.0)) * F.lit(weight) for name, weight in weights.items()), F.lit(0.0))
    return F.col("close") * (1 + bounded(move))
