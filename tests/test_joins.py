"""Join operators: NULL-key spreading, SQL NULL semantics, the first-in-range match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.operators.joins import first_range_match, left_join_spread, lookup_join


def test_null_keys_are_spread_over_the_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id")).alias("k"), "id")
        right = spark.range(0, 4000, 4).select(F.col("id").alias("rk"), F.lit("x").alias("v"))
        out = left_join_spread(left, right, ["k"], ["rk"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        keys = [line for line in plan.split("\n") if "hashpartitioning(" in line]
        assert keys and all("__null_spread" in line for line in keys)
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert max(r["count"] for r in sizes) < 0.5 * 4000
        assert out.count() == 4000
        assert out.filter(F.col("v").isNotNull()).count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_lookup_join_null_semantics(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", "ra"), ("a", "rb"), (None, "rn")], "k string, v string")
    sql = sorted((r["x"], r["v"]) for r in lookup_join(left, right, "k").collect())
    assert sql == [(1, "ra"), (1, "rb"), (2, None)]
    pandas_like = sorted((r["x"], r["v"]) for r in lookup_join(left, right, "k", null_safe=True).collect())
    assert pandas_like == [(1, "ra"), (1, "rb"), (2, "rn")]


def test_first_range_match_equals_theta_join(spark):
    # Made-up schedule: window 03-26 10:00 .. 03-28 15:00, padded by a day on each side.
    iv = spark.createDataFrame(
        [(1, dt.datetime(2019, 3, 26, 10), dt.datetime(2019, 3, 28, 15)), (2, None, dt.datetime(2019, 3, 28)),
         (3, dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 2))],
        "rid long, s timestamp_ntz, e timestamp_ntz",
    )
    pts = spark.createDataFrame(
        [(dt.date(2019, 3, 25), 10, 5), (dt.date(2019, 3, 26), 11, 4), (dt.date(2019, 3, 29), 12, 3),
         (dt.date(2019, 3, 30), 13, 1), (dt.date(2019, 3, 29), 14, 9)],
        "d date, v long, o long",
    )
    got = {r["rid"]: (r["m_value"], r["m_candidates"]) for r in
           first_range_match(iv, pts, "s", "e", "d", "v", "o", "rid", out_prefix="m").collect()}
    assert got == {1: (12, 3), 2: (None, 0), 3: (None, 0)}
    plan = first_range_match(iv, pts, "s", "e", "d", "v", "o", "rid")._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
