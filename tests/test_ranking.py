"""Ranks where most rows have no value."""

from pyspark.sql import functions as F

from paddock.operators.ranking import number_rows, rank_desc


def test_missing_values_share_the_last_rank_and_stay_spread(spark):
    df = spark.range(4000, numPartitions=8).select(
        F.when(F.col("id") < 2000, "x").alias("g"), F.when(F.col("id") % 10 == 0, (F.col("id") / 20).cast("int") + 0.0).alias("v")
    )
    ranked = rank_desc(df, "v", by=["g"], alias="r")
    rows = ranked.collect()
    values = {g: [r["v"] for r in rows if r["g"] == g and r["v"] is not None] for g in ("x", None)}
    assert len(rows) == 4000
    for r in rows:
        own = values[r["g"]]
        assert r["r"] == 1 + (len(own) if r["v"] is None else sum(v > r["v"] for v in own))
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 1000


def test_rows_are_numbered_in_order_over_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    assert [(r.v, r.number) for r in number_rows(rows, ["v"]).orderBy("v").collect()] == [(v, v + 1) for v in range(1000)]
