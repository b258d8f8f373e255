"""The star builders against their reference SQL, on a scale folder and on the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_frame
from paddock.plans import warehouse as W
from paddock.plans import warehouse_sql as Q
from paddock.sources.feeds import read_feeds


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def feeds(spark, folder):
    return read_feeds(spark, folder)


@pytest.fixture(scope="module")
def star(feeds):
    return W.build_star(feeds)


def test_driver_dim(star, folder):
    assert_same_rows(star["driver_dim"], duck_frame(folder, Q.DRIVER_DIM_SQL))


def test_venue_dim(star, folder):
    assert_same_rows(star["venue_dim"], duck_frame(folder, Q.VENUE_DIM_SQL))


def test_team_dim(star, folder):
    assert_same_rows(star["team_dim"], duck_frame(folder, Q.TEAM_DIM_SQL))


def test_season_dim(star, folder):
    assert_same_rows(star["season_dim"], duck_frame(folder, Q.SEASON_DIM_SQL))


def test_race_event_dim(star, folder):
    assert_same_rows(star["race_event_dim"], duck_frame(folder, Q.RACE_EVENT_DIM_SQL))


def test_race_date_match(feeds, folder):
    got = W.race_date_match(feeds["season_races"], feeds["races"])
    assert_same_rows(got, duck_frame(folder, Q.RACE_DATE_MATCH_SQL))


def test_fact_table(star, folder):
    assert_same_rows(star["fact_table"], duck_frame(folder, Q.FACT_TABLE_SQL))


def test_star_flatten(star, folder):
    got = W.star_flatten(star)
    assert len(got.columns) == 43
    assert_same_rows(got, duck_frame(folder, Q.STAR_FLATTEN_SQL))


def test_star_view_keeps_every_fact(star, folder):
    got = W.star_view(star)
    assert got.count() == star["fact_table"].count()
    assert_same_rows(got, duck_frame(folder, Q.STAR_VIEW_SQL))


def test_fact_plan_has_no_nested_loop_join(star):
    plan = star["fact_table"]._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan
    assert "CartesianProduct" not in plan


def test_entries_are_not_shuffled_for_their_results(spark, tiny_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = W.fact_table(read_feeds(spark, tiny_dir))._jdf.queryExecution().executedPlan().toString()
        keys = [line.split("hashpartitioning(")[1] for line in plan.split("\n") if "hashpartitioning(" in line]
        assert any("__e_event" in k for k in keys) and not any("__e_name" in k for k in keys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_reports_leave_out_what_they_do_not_show(spark, data_root):
    star = W.read_star_feeds(spark, os.path.join(data_root, "sf0.001"))
    plan = W.star_view(star, ["TeamName", "IndividualPoints"])._jdf.queryExecution().optimizedPlan().toString()
    # The winner's time, a window over each race, is only for the race times.
    assert "windowspecdefinition(RaceId" not in plan
    assert "windowspecdefinition(RaceId" in star["fact_table"]._jdf.queryExecution().optimizedPlan().toString()
