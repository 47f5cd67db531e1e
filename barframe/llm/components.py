"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.session import run_folder
from barframe.sources.store import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Every round links each node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until each node hangs on its component's
    smallest node. Neighbours are only reduced to their minimum, never gathered.
    """
    spark = edges.sparkSession
    both = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    both = stage(both, run_folder(spark, "edges"))
    state = None
    while True:
        around = both.union(both.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        both = stage(small.union(least.select("a", F.col("m").alias("b"))).distinct(), run_folder(spark, "edges"))
        now = both.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return both.select(F.col("a").alias("node"), F.col("b").alias("component")).union(both.select("b", "b").distinct())
