"""Which races, drivers and teams of the two feeds are the same, by mutual best support.

Dates alone pick the wrong race where several championships race on one weekend, and exact
names miss drivers that are spelled differently. Here a weekend and a race of its dates match
if their finishing orders agree best, seen from both sides. The cars of matched races then tell
which driver and team ids stand for each other.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.scalars import full_name, integer_text, iso_date, naive_timestamp
from paddock.plans.warehouse import RACE_SESSION
from paddock.session import checkpoint_root
from paddock.streaming.ingest import merge_latest

Feeds = Mapping[str, DataFrame]

#: Days in one block of the calendar: most weekend windows touch one or two blocks.
BLOCK_DAYS = 8


def plain_text(text: str) -> str:
    """Text without regard to case, composed or decomposed accents, and edge or repeated white space."""
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@F.pandas_udf(StringType())
def _plain(texts: pd.Series) -> pd.Series:
    known = {t: plain_text(t) for t in texts.dropna().unique()}
    return texts.map(known)


def _block(day: Column) -> Column:
    return F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / BLOCK_DAYS)


def races_of_weekends(race_sessions: DataFrame) -> DataFrame:
    """The race sessions, whatever the case and spaces of their description: eventId, weekend."""
    return race_sessions.filter(_plain("description") == plain_text(RACE_SESSION)).select("eventId", F.col("raceId").alias("weekend"))


def race_entries(feeds: Feeds) -> DataFrame:
    """Cars of every weekend's race session: weekend, name, position, driverId, teamId."""
    sessions = races_of_weekends(feeds["race_sessions"])
    entries = feeds["session_entries"].select("eventId", "driver_name", "position", "driverId", "teamId")
    return entries.join(sessions, "eventId").filter("driver_name IS NOT NULL").select(
        "weekend", _plain("driver_name").alias("name"), "position", "driverId", "teamId"
    )


def named_results(results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Results with their driver's name: race, name, position, driverId, constructorId."""
    names = drivers.select("driverId", _plain(full_name("surname", "forename")).alias("name")).filter("name IS NOT NULL")
    return results.join(names, "driverId").select(
        F.col("raceId").alias("race"), "name", integer_text("position").alias("position"), "driverId", "constructorId"
    )


def matched_races(entries: DataFrame, results: DataFrame, season_races: DataFrame, races: DataFrame) -> DataFrame:
    """Weekends and races that are each other's best: weekend, race, support, seasonId.

    A race is a candidate if its date lies in the window of any of the weekend's schedule rows,
    padded by a day. Support is the number of names with equal finishing positions. Pairs are
    found through these names and a block of the calendar, so candidates without a common
    finisher, however many championships share a date, are never listed.
    """
    pad = F.make_dt_interval(F.lit(1))
    windows = season_races.select(
        F.col("raceId").alias("weekend"), (naive_timestamp("scheduled") - pad).alias("start"), (naive_timestamp("scheduled_end") + pad).alias("end")
    ).filter("start <= end").distinct()
    first, last = _block(F.col("start").cast("date")), _block(F.col("end").cast("date"))
    windows = windows.withColumn("block", F.explode(F.sequence(first, last)))
    dates = races.select(F.col("raceId").alias("race"), iso_date("date").alias("day"), F.col("src_order").alias("race_order"))
    finishers = entries.filter("position IS NOT NULL").select("weekend", "name", "position").distinct().join(windows, "weekend")
    classified = results.filter("position IS NOT NULL").select("race", "name", "position").distinct().join(dates, "race")
    classified = classified.filter("day IS NOT NULL").withColumn("block", _block(F.col("day")))
    support = (
        finishers.join(classified, ["name", "position", "block"])
        .filter("day BETWEEN start AND end")
        .groupBy("weekend", "race", "race_order")
        .agg(F.count_distinct("name").alias("support"))
    )
    firsts = season_races.groupBy(F.col("raceId").alias("weekend")).agg(
        F.min("src_order").alias("weekend_order"), F.min_by("seasonId", "src_order").alias("seasonId")
    )
    pairs = support.join(firsts, "weekend")
    ours = F.max_by("race", F.struct("support", -F.col("race_order"))).alias("race")
    theirs = F.max_by("weekend", F.struct("support", -F.col("weekend_order"))).alias("weekend")
    mutual = pairs.groupBy("weekend").agg(ours).join(pairs.groupBy("race").agg(theirs), ["weekend", "race"])
    return pairs.join(mutual, ["weekend", "race"]).select("weekend", "race", "support", "seasonId")


def _by_cars(cars: DataFrame, kind: str, event_id: str, results_id: str) -> DataFrame:
    """Each event-feed id with the results-feed id that it shares cars with in most races."""
    support = cars.filter(F.col(event_id).isNotNull()).groupBy(event_id, results_id).agg(F.count_distinct("race").alias("support"))
    best = F.max_by(F.struct(F.col(results_id).alias("id"), "support"), F.struct("support", -F.col(results_id))).alias("best")
    return support.groupBy(F.col(event_id).alias("event_id")).agg(best).select(
        F.lit(kind).alias("kind"), "event_id", F.col("best.id").alias("results_id"), F.col("best.support").alias("support")
    )


def feed_crosswalk(feeds: Feeds) -> DataFrame:
    """Per kind (race, driver, team) and event-feed id the results-feed id it stands for: kind,
    event_id, results_id, support.

    Ties go to the row first in its file for races and to the lowest results id otherwise. Ids
    without a match are absent. The current version of every result counts.
    """
    entries, results = race_entries(feeds), named_results(merge_latest(None, feeds["results"]), feeds["drivers"])
    races = matched_races(entries, results, feeds["season_races"], feeds["races"])
    cars = (
        entries.join(races.select("weekend", "race"), "weekend")
        .select("race", "name", F.col("driverId").alias("event_driver"), F.col("teamId").alias("event_team"))
        .join(results, ["race", "name"])
    )
    matched = races.select(F.lit("race").alias("kind"), F.col("weekend").alias("event_id"), F.col("race").alias("results_id"), "support")
    return matched.unionByName(_by_cars(cars, "driver", "event_driver", "driverId")).unionByName(
        _by_cars(cars, "team", "event_team", "constructorId")
    )


def merged_race_records(feeds: Feeds) -> DataFrame:
    """One record per car and race from both feeds, also of cars that only one of them knows.

    An entry and a result are the same car if the crosswalk matches their races and their
    drivers. position, grid and laps are the entry's, or the result's where it has none;
    ``conflicts`` names those of the three that both feeds give differently. ``source`` is
    both, event or results.
    """
    checkpoint_root(feeds["results"].sparkSession)
    links = feed_crosswalk(feeds).select("kind", "event_id", "results_id").checkpoint()
    linked = lambda kind, event, result: links.filter(F.col("kind") == kind).select(
        F.col("event_id").alias(event), F.col("results_id").alias(result)
    )
    fields = ("position", "grid", "laps")
    entries = (
        feeds["session_entries"].join(races_of_weekends(feeds["race_sessions"]), "eventId")
        .groupBy(F.col("weekend").alias("event_raceId"), F.col("driverId").alias("event_driverId"))
        .agg(F.min_by(F.struct(*fields), "src_order").alias("e"))
        .join(linked("race", "event_raceId", "race"), "event_raceId", "left")
        .join(linked("driver", "event_driverId", "driver"), "event_driverId", "left")
    )
    results = merge_latest(None, feeds["results"]).select(
        F.col("raceId").alias("results_raceId"), "resultId", "points", "driverId",
        F.struct(integer_text("position").alias("position"), "grid", "laps").alias("r"),
    )
    # Entries without a match are spread by their own ids: a full join would send all of them to one task.
    apart = F.when(F.col("race").isNull() | F.col("driver").isNull(), F.xxhash64("event_raceId", "event_driverId")).otherwise(0)
    entries = entries.withColumn("entry_part", apart)
    results = results.withColumn("result_part", F.pmod(F.xxhash64("resultId"), F.lit(1)))
    same = [F.col("race") == F.col("results_raceId"), F.col("driver") == F.col("driverId"), F.col("entry_part") == F.col("result_part")]
    source = F.when(F.col("resultId").isNull(), "event").when(F.col("event_raceId").isNull(), "results").otherwise("both")
    differing = F.array_compact(F.array(*[F.when(F.col(f"e.{f}") != F.col(f"r.{f}"), F.lit(f)) for f in fields]))
    return entries.join(results, same, "full_outer").select(
        "event_raceId", "event_driverId", "results_raceId", "resultId", source.alias("source"),
        *[F.coalesce(f"e.{f}", f"r.{f}").alias(f) for f in fields], "points", F.array_join(differing, ",").alias("conflicts"),
    )


def championship_standings(feeds: Feeds) -> DataFrame:
    """Points and standing of every driver and team after each race of its championship season.

    Seasons consist of the races that both feeds know. Each competitor with a result in the
    season has a row for every one of its races, also those it missed; equal points share a
    standing. Columns: championship (drivers or teams), seasonId, race_number, raceId,
    competitorId, points, standing.
    """
    current = merge_latest(None, feeds["results"])
    matched = matched_races(race_entries(feeds), named_results(current, feeds["drivers"]), feeds["season_races"], feeds["races"])
    dates = feeds["races"].select(F.col("raceId").alias("race"), "date")
    season = F.row_number().over(Window.partitionBy("seasonId").orderBy("date", "race"))
    races = matched.join(dates, "race").select("seasonId", season.alias("race_number"), F.col("race").alias("raceId"))
    sides = F.explode(
        F.array(
            F.struct(F.lit("drivers").alias("championship"), F.col("driverId").alias("competitorId")),
            F.struct(F.lit("teams").alias("championship"), F.col("constructorId").alias("competitorId")),
        )
    )
    scored = (
        current.select("raceId", "points", sides.alias("side"))
        .groupBy("raceId", "side.championship", "side.competitorId")
        .agg(F.sum("points").alias("points"))
        .join(races, "raceId")
    )
    # Every competitor of a season in every race of it: as many rows as the result itself.
    grid = scored.select("championship", "seasonId", "competitorId").distinct().join(races, "seasonId")
    keys = ["championship", "seasonId", "race_number", "raceId", "competitorId"]
    so_far = Window.partitionBy("championship", "seasonId", "competitorId").orderBy("race_number")
    total = grid.join(scored, keys, "left").withColumn("points", F.sum(F.coalesce("points", F.lit(0.0))).over(so_far))
    after_race = Window.partitionBy("championship", "seasonId", "race_number").orderBy(F.desc("points"))
    return total.select(*keys, "points", F.rank().over(after_race).alias("standing"))
