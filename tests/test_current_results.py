"""Current results and team points in buckets: merges, replays and untouched buckets."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from paddock.sources.feeds import FEED_SCHEMAS
from paddock.streaming.buckets import BucketTable
from paddock.streaming.points import current_team_month_points, team_month_points_stream


def _delivery(spark, folder, day, rows):
    """Made-up results (resultId, raceId, constructorId, points) delivered on one day."""
    full = [(i, race, 1, team, 1, "1", p, 50, None, None, None, datetime(2020, 1, day), i) for i, race, team, p in rows]
    spark.createDataFrame(full, FEED_SCHEMAS["results"]).write.mode("append").parquet(folder)


def test_a_batch_run_again_changes_nothing(spark, scratch_dir):
    rows = spark.range(20).withColumn("n", F.lit(1))
    table = BucketTable(spark, f"{scratch_dir}/t", rows.schema, F.floor(F.col("id") / 10))
    table.replace(0, [0, 1], rows)
    for _ in range(2):
        table.replace(1, [1], table.read([1], before=1).filter("id > 100"))
        assert sorted(r.id for r in table.read().collect()) == list(range(10))
    assert table.read(before=1).count() == 20
    assert table.read([7]).count() == 0


def test_points_move_with_amendments(spark, scratch_dir):
    races = spark.createDataFrame([(1, 2020, 1, "a", "2020-01-05", 0), (2, 2020, 2, "b", "2021-03-01", 1)], FEED_SCHEMAS["races"])
    teams = spark.createDataFrame([(1, "x", "X", None, None, 0), (2, "y", "Y", None, None, 1)], FEED_SCHEMAS["constructors"])
    landing, state, cp = (f"{scratch_dir}/{n}" for n in ("landing", "state", "cp"))
    steps = [
        ([(1, 1, 1, 10.0), (2, 1, 1, 0.0), (3, 2, 2, 4.5), (4, 9, 1, 3.0)], {("X", 1): 10.0, ("Y", 3): 4.5}),
        ([(1, 1, 2, 8.0)], {("X", 1): 0.0, ("Y", 1): 8.0, ("Y", 3): 4.5}),
        ([(2, 2, 2, 1.5)], {("Y", 1): 8.0, ("Y", 3): 6.0}),
    ]
    for day, (rows, want) in enumerate(steps, 1):
        _delivery(spark, landing, day, rows)
        team_month_points_stream(spark, landing, races, teams, state, cp)
        assert {(r.name, r.month.month): r.points for r in current_team_month_points(spark, state).collect()} == pytest.approx(want)
