"""Agreement of sessions with races: what its joins keep in memory."""

from paddock.plans.analysis import session_race_agreement
from paddock.sources.feeds import read_feeds


def test_sessions_and_entries_are_never_broadcast(spark, tiny_dir):
    feeds = read_feeds(spark, tiny_dir, ("session_entries", "race_sessions", "season_races"))
    plan = session_race_agreement(*feeds.values())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
