"""Window, ordering, dimension and calendar operators against brute-force Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import calendar_parts
from paddock.operators.ranking import sort_by_measure, sort_rows
from paddock.operators.windows import gap_to_absolute
from paddock.plans.quality import weekend_coverage
from paddock.plans.warehouse import extend_dimension
from paddock.sources.feeds import inline_rows


def _brute_gap(rows):
    """Reference: first rank-1 row with a time per group, by order; others add their gap."""
    winners = {}
    for g, r, d, o in sorted(rows, key=lambda t: t[3]):
        if g is not None and r == 1 and d is not None and g not in winners:
            winners[g] = d
    out = []
    for g, r, d, o in rows:
        w = winners.get(g) if g is not None else None
        out.append((o, None if d is None or w is None else (d if r == 1 else w + d)))
    return sorted(out)


def test_gap_to_absolute_matches_brute_force(spark):
    # Made-up race rows: two winners in race 1 (the earlier one counts), a race with
    # no timed winner, NULL race keys, NULL ranks and NULL times.
    rows = [
        (1, 1, 5000, 3), (1, 1, 4000, 7), (1, 2, 120, 4), (1, None, 50, 5), (1, 3, None, 6),
        (2, 1, None, 1), (2, 2, 300, 2),
        (None, 1, 900, 8), (None, 2, 10, 9), (None, None, None, 10),
        (3, 2, 7, 11), (3, 1, 100, 12),
    ]
    df = spark.createDataFrame(rows, "g long, r long, d long, o long")
    got = sorted((x["o"], x["absolute"]) for x in gap_to_absolute(df, "g", "r", "d", ["o"]).collect())
    assert got == _brute_gap(rows)


def test_gap_to_absolute_spreads_null_groups(spark):
    df = spark.range(2000).select(F.lit(None).cast("long").alias("g"), F.lit(2).alias("r"),
                                  F.col("id").alias("d"), F.col("id").alias("o"))
    plan = gap_to_absolute(df, "g", "r", "d", ["o"])._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64" in plan.split("Window")[1]
    assert gap_to_absolute(df, "g", "r", "d", ["o"]).filter(F.col("absolute").isNotNull()).count() == 0


def test_sort_rows_puts_nulls_last(spark):
    df = spark.createDataFrame([(3, "c"), (None, "n"), (1, "a"), (1, None)], "k int, v string")
    assert [tuple(r) for r in sort_rows(df, ["k", "v"]).collect()] == [(1, "a"), (1, None), (3, "c"), (None, "n")]


def test_sort_by_measure_positions(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), ("b", 5.0), ("c", 2.0), ("c", 2.0), ("d", None), (None, 4.0)],
        "name string, speed double",
    )
    got = [tuple(r) for r in sort_by_measure(df, ["name"], F.avg("speed")).collect()]
    # averages: b 5, None 4, a 2, c 2, d NULL
    assert got == [("b", 1), (None, 2), ("a", 3), ("c", 3), ("d", 5)]


def test_extend_dimension_mints_after_the_largest_id(spark):
    dim = spark.createDataFrame([("t:7", "Alpha"), ("t:12", "Beta")], "TeamId string, TeamName string")
    ids = spark.createDataFrame([("t:7",), ("t:12",), ("t:30x",), (None,)], "TeamId string")
    new = inline_rows(spark, [(1, "Gamma"), (0, "Alpha")], "o int, TeamName string")
    got = sorted(tuple(r) for r in extend_dimension(dim, ids, new, "TeamId", "t:", "o").collect())
    assert got == [("t:12", "Beta"), ("t:31", "Alpha"), ("t:32", "Gamma"), ("t:7", "Alpha")]


def test_inline_rows_are_a_sized_local_plan(spark):
    df = inline_rows(spark, [(1, None), (2, "x")], "a int, b string")
    assert [tuple(r) for r in df.collect()] == [(1, None), (2, "x")]
    assert "ExistingRDD" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert inline_rows(spark, [], "a int").count() == 0


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 3, 31, 23, 59),), (None,)], "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(*calendar_parts("ts")).collect()]
    assert got == [(dt.date(2019, 3, 1), 2019, 3), (None, None, None)]


def test_weekend_coverage_counts_each_weekend_once(spark):
    # Made-up weekends: one matched, one listed under two seasons, one without an end.
    rows = [
        (1, "a", "s1", "2020-03-06T09:00:00", "2020-03-08T17:00:00"),
        (2, "b", "s1", "2020-05-01T09:00:00", "2020-05-03T17:00:00"),
        (3, "b", "s2", "2020-05-01T09:00:00", "2020-05-03T17:00:00"),
        (4, "c", "s1", "2020-06-05T09:00:00", None),
    ]
    weekends = spark.createDataFrame(
        rows, "src_order long, raceId string, seasonId string, scheduled string, scheduled_end string"
    )
    races = spark.createDataFrame(
        [(1, 10, 2020, "2020-03-08"), (2, 11, 2020, "2020-09-06")], "src_order long, raceId long, year long, date string"
    )
    got = {tuple(r) for r in weekend_coverage(weekends, races).collect()}
    assert got == {("event_only", 2020, 1), ("event_unscheduled", 2020, 1), ("results_only", 2020, 1)}
