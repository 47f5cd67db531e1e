from pyspark.sql import functions as F

from barframe.operators.joins import bounded_broadcast, restrict


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_broadcast_respects_the_limit(spark):
    big = spark.range(0, 100000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    hinted = big.join(bounded_broadcast(small, limit=100), "k", "left_semi")
    assert "BroadcastExchange" in _plan(hinted) and hinted.count() == 10
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plain = big.join(bounded_broadcast(small, limit=5), "k", "left_semi")
        assert "BroadcastExchange" not in _plan(plain) and plain.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_restrict_keeps_columns_and_never_multiplies(spark):
    df = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (3, "AAA")], "n int, symbol string")
    watch = spark.createDataFrame([("AAA",), ("AAA",)], "symbol string")
    out = restrict(df, watch)
    assert out.columns == ["n", "symbol"]
    assert sorted(r.n for r in out.collect()) == [1, 3]
