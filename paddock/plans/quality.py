"""Feed validation and reconciliation-quality reports.

These answer "why did a row not make it into the fact?" and "what does the typed
cast do to the raw text?" without stopping a load. All are single-pass
aggregates or joins against small per-key tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.scalars import (
    MISSING_TOKEN,
    decimal_text,
    format_duration,
    full_name,
    integer_text,
    iso_date,
    naive_timestamp,
    parse_duration,
)
from paddock.operators.aggregates import dedup_first, union_rows
from paddock.operators.cleaning import cast_columns, cast_failure_counts, sentinel_to_null
from paddock.operators.joins import left_join_spread
from paddock.plans.warehouse import RACE_SESSION, Feeds, Star, build_dimension, star_view, weekend_matches

# Typed view of the results feed's numeric text columns.
RESULTS_NUMERIC_TEXT = {"position": "bigint", "fastestLap": "bigint", "fastestLapSpeed": "double"}


def duration_parse(session_entries: DataFrame) -> DataFrame:
    """Race and gap time text of every entry in milliseconds."""
    return session_entries.select("src_order", "time", parse_duration("time").alias("ms"))


def schedule_wall_clock(race_sessions: DataFrame) -> DataFrame:
    """Session schedule text as wall-clock timestamps, offsets dropped."""
    return race_sessions.select(
        "eventId",
        naive_timestamp("scheduled").alias("scheduled_at"),
        naive_timestamp("scheduled_end").alias("scheduled_end_at"),
    )


def race_time_reconstruction(results: DataFrame) -> DataFrame:
    """Every result's total race time: the winner's own time, others winner time plus gap.

    The winner time per race is the own time of the lowest-``src_order`` row whose
    position is exactly '1' and whose time parses; it is a partial aggregate over
    the winner rows only, then joined back on the race id.
    """
    own = results.select(
        "src_order", "resultId", "raceId", "position",
        parse_duration(F.nullif(F.col("time"), F.lit(MISSING_TOKEN))).alias("own_ms"),
    )
    winners = (
        own.filter((F.col("position") == "1") & F.col("own_ms").isNotNull())
        .groupBy(F.col("raceId").alias("__w_race"))
        .agg(F.min_by("own_ms", "src_order").alias("__win_ms"))
    )
    joined = left_join_spread(own, winners, ["raceId"], ["__w_race"])
    total = (
        F.when(F.col("own_ms").isNull() | F.col("__win_ms").isNull(), F.lit(None).cast("long"))
        .when(F.col("position") == "1", F.col("own_ms"))
        .otherwise(F.col("__win_ms") + F.col("own_ms"))
    )
    return joined.select("src_order", "resultId", "raceId", total.alias("total_ms")).withColumn(
        "total_time", format_duration("total_ms")
    )


def driver_name_match(session_entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per event-feed driver name: entries carrying it and results drivers composing to it."""
    entries = (
        session_entries.filter(F.col("driver_name").isNotNull())
        .groupBy("driver_name")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    composed = (
        drivers.select(full_name("surname", "forename").alias("__name"))
        .filter(F.col("__name").isNotNull())
        .groupBy("__name")
        .agg(F.count(F.lit(1)).alias("result_drivers"))
    )
    return entries.join(composed, entries["driver_name"] == composed["__name"], "left").select(
        "driver_name", "entries", F.coalesce("result_drivers", F.lit(0)).cast("long").alias("result_drivers")
    )


def constructor_name_match(constructors: DataFrame, team_positions: DataFrame) -> DataFrame:
    """Per constructor: how many event-feed team ids carry exactly its name."""
    feed_teams = build_dimension(team_positions, ["teamId", "team_name"], {"teamId": "TeamId", "team_name": "TeamName"})
    per_name = feed_teams.groupBy(F.col("TeamName").alias("__tname")).agg(F.count(F.lit(1)).alias("team_ids"))
    return constructors.join(per_name, constructors["name"] == per_name["__tname"], "left").select(
        "constructorId", "name", F.coalesce("team_ids", F.lit(0)).cast("long").alias("team_ids")
    )


def unmatched_entries(feeds: Feeds) -> DataFrame:
    """Race-session entries that get no results row, with the first failing step.

    One row per entry and weekend schedule row it joins. Reasons, checked in order:
    ``no_schedule`` (no schedule row, or an end is missing or unreadable),
    ``no_results_race`` (no results race in the padded window) and
    ``no_driver_match`` (no result of that race carries the entry's driver name).
    """
    sessions = feeds["race_sessions"].filter(F.col("description") == RACE_SESSION).select(
        F.col("eventId").alias("__ev"), F.col("raceId").alias("__race")
    )
    entries = feeds["session_entries"].select("src_order", "eventId", "driverId", "driver_name")
    base = entries.join(sessions, entries["eventId"] == sessions["__ev"], "inner").drop("__ev")
    wk = weekend_matches(feeds["season_races"], feeds["races"]).select(
        F.col("raceId").alias("__wk_race"), F.col("src_order").alias("__wk_order"),
        "window_start", "window_end", "matched_raceId",
    )
    base = left_join_spread(base, wk, ["__race"], ["__wk_race"])
    names = feeds["drivers"].select("driverId", full_name("surname", "forename").alias("__name"))
    keys = (
        feeds["results"].select(F.col("raceId").alias("__r_race"), F.col("driverId").alias("__r_driver"))
        .join(names, F.col("__r_driver") == names["driverId"], "inner")
        .select("__r_race", F.col("__name").alias("__r_name"))
        .filter(F.col("__r_name").isNotNull())
        .distinct()
        .withColumn("__hit", F.lit(True))
    )
    base = left_join_spread(base, keys, ["matched_raceId", "driver_name"], ["__r_race", "__r_name"])
    reason = (
        F.when(F.col("__wk_order").isNull() | F.col("window_start").isNull() | F.col("window_end").isNull(),
               F.lit("no_schedule"))
        .when(F.col("matched_raceId").isNull(), F.lit("no_results_race"))
        .when(F.col("__hit").isNull(), F.lit("no_driver_match"))
    )
    return base.select("src_order", "eventId", "driverId", reason.alias("reason")).filter(F.col("reason").isNotNull())


def results_typed_cast(results: DataFrame) -> DataFrame:
    """Results with ``\\N`` cells NULL and numeric text columns typed; bad cells NULL."""
    clean = sentinel_to_null(results)
    return clean.withColumns(
        {
            "position": integer_text("position"),
            "fastestLap": integer_text("fastestLap"),
            "fastestLapSpeed": decimal_text("fastestLapSpeed"),
        }
    )


def results_cast_keep(results: DataFrame, types=None) -> DataFrame:
    """Results cast by a type map, a column left as text when any of its cells fails."""
    return cast_columns(sentinel_to_null(results), types or RESULTS_NUMERIC_TEXT, on_error="keep")


def results_cast_failures(results: DataFrame) -> DataFrame:
    """Per checked column: cells, missing cells and cells the typed cast would null."""
    return cast_failure_counts(results, RESULTS_NUMERIC_TEXT)


def duplicate_delivery_audit(results: DataFrame) -> DataFrame:
    """Results delivered more than once: copies, distinct versions, first and last delivery."""
    version = F.struct(*[F.col(c) for c in results.columns if c not in ("src_order", "delivered")])
    return (
        results.groupBy("resultId")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("delivered").alias("first_delivered"),
            F.max("delivered").alias("last_delivered"),
        )
        .filter(F.col("copies") > 1)
        .select("resultId", F.col("copies").cast("long"), F.col("versions").cast("long"),
                "first_delivered", "last_delivered")
    )


def latest_results(results: DataFrame) -> DataFrame:
    """The current version of every result: latest ``delivered``, then highest ``src_order``."""
    cols = results.columns
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("delivered", "src_order")).alias("__v")
    return results.groupBy("resultId").agg(latest).select(*[F.col(f"__v.{c}").alias(c) for c in cols])


def team_name_history(team_positions: DataFrame) -> DataFrame:
    """Every name each event-feed team id carries: rows, first and last file position.

    A team renamed under the same id, or a name with a trailing space, matches the
    results feed's constructor only under one of its spellings; this lists them all.
    """
    return (
        team_positions.groupBy("teamId", "team_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("src_order").alias("first_src_order"),
            F.max("src_order").alias("last_src_order"),
        )
        .select("teamId", "team_name", F.col("rows").cast("long"), "first_src_order", "last_src_order")
    )


def weekend_coverage(season_races: DataFrame, races: DataFrame, pad_days: int = 1) -> DataFrame:
    """Race weekends present in only one feed, per year: (feed, year, weekends).

    ``event_only`` counts weekends whose padded windows hold no results race, each once
    even if listed under several seasons; ``event_unscheduled`` those without a readable
    start and end, of which nothing can be said. ``results_only`` counts results races
    whose date lies in no padded window of any championship. The covered days are a
    distinct set of calendar days, so the anti-join side is bounded by the calendar.
    """
    matched = weekend_matches(season_races, races, pad_days)
    weekends = matched.groupBy("raceId").agg(
        F.max("candidates").alias("candidates"),
        F.min(F.year(F.coalesce("window_start", "window_end"))).alias("year"),
        F.bool_or(F.col("window_start").isNotNull() & F.col("window_end").isNotNull()).alias("scheduled"),
    )
    event_only = weekends.filter(F.col("candidates") == 0).select(
        F.when(F.col("scheduled"), "event_only").otherwise("event_unscheduled").alias("feed"), "year"
    )
    first_day = F.when(F.col("window_start") == F.col("window_start").cast("date").cast("timestamp_ntz"),
                       F.col("window_start").cast("date")).otherwise(F.date_add(F.col("window_start").cast("date"), 1))
    covered = matched.select(
        F.explode(F.when(first_day <= F.col("window_end").cast("date"),
                         F.sequence(first_day, F.col("window_end").cast("date"), F.expr("interval 1 day")))).alias("day")
    ).distinct()
    dated = races.select(iso_date("date").alias("day"), "year")
    results_only = dated.join(covered, "day", "left_anti").select(
        F.lit("results_only").alias("feed"), F.col("year").cast("int").alias("year")
    )
    return (
        event_only.unionByName(results_only)
        .groupBy("feed", "year")
        .agg(F.count(F.lit(1)).cast("long").alias("weekends"))
    )


def late_delivery_profile(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per delivery day, how many results came late, by how many days, and for which oldest month.

    A result is due the day after its race. Repeated deliveries of one row count once; a
    result whose race or race date is unknown counts as delivered only.
    """
    race_days = races.select("raceId", iso_date("date").alias("race_day"))
    delivered = results.drop("src_order").distinct().join(race_days, "raceId", "left")
    day = F.col("delivered").cast("date")
    days_late = F.date_diff(day, F.date_add("race_day", 1))
    late = F.when(days_late > 0, days_late)
    return delivered.groupBy(day.alias("delivery_day")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count(late).alias("late_results"),
        F.min(late).alias("min_days_late"),
        F.avg(late).alias("avg_days_late"),
        F.max(late).alias("max_days_late"),
        F.trunc(F.min(F.when(days_late > 0, F.col("race_day"))), "month").alias("oldest_month"),
    )


def points_source_reconciliation(feeds: Feeds, star: Star) -> DataFrame:
    """Points per team and year in the results feed and in the reports, with the difference.

    A negative difference is points lost in matching, a positive one points counted more
    than once or given to the wrong race. Unknown teams and years form groups of their own
    on both sides, so the source points add up to those of all current results.
    """
    teams = feeds["constructors"].select("constructorId", F.col("name").alias("TeamName"))
    years = feeds["races"].select("raceId", F.year(iso_date("date")).alias("Year"))
    source = latest_results(feeds["results"]).join(teams, "constructorId", "left").join(years, "raceId", "left")
    source = source.groupBy("TeamName", "Year").agg(F.sum("points").alias("source_points"))
    shown = star_view(star, ["TeamName", "ScheduledStart", "IndividualPoints"])
    shown = shown.groupBy("TeamName", F.year("ScheduledStart").alias("Year")).agg(
        F.sum("IndividualPoints").alias("warehouse_points")
    )
    # Appending and grouping once more lets null groups meet, which a join would not.
    both = union_rows(source, shown).groupBy("TeamName", "Year").agg(
        *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("source_points", "warehouse_points"))
    )
    return both.withColumn("difference", F.col("warehouse_points") - F.col("source_points"))


def teammate_comparison(session_entries: DataFrame, race_sessions: DataFrame, season_races: DataFrame) -> DataFrame:
    """How often each driver beat each teammate in races and on the grid, per season and team.

    A driver without a place is behind one with a place; equal or missing places count for
    neither. Only the first row of a driver in a session counts.
    """
    seasons = season_races.groupBy("raceId").agg(F.min_by("seasonId", "src_order").alias("seasonId"))
    sessions = race_sessions.filter(F.col("description") == RACE_SESSION).select("eventId", "raceId")
    sessions = sessions.join(seasons, "raceId", "left").select("eventId", "seasonId")
    entries = session_entries.select("eventId", "driverId", "teamId", "position", "grid", "src_order")
    entries = dedup_first(entries.join(sessions, "eventId"), ["eventId", "driverId"], "src_order")
    entries = entries.filter(F.col("teamId").isNotNull())
    a = entries.withColumnsRenamed({"driverId": "driver_a", "position": "position_a", "grid": "grid_a"})
    b = entries.select("eventId", "teamId", F.col("driverId").alias("driver_b"),
                       F.col("position").alias("position_b"), F.col("grid").alias("grid_b"))
    # A team enters a few cars per session, which bounds the pairs.
    pairs = a.join(b, ["eventId", "teamId"]).filter(F.col("driver_a") < F.col("driver_b"))

    def ahead(place: str, x: str, y: str):
        mine, other = F.col(f"{place}_{x}"), F.col(f"{place}_{y}")
        return F.count_if(mine.isNotNull() & (other.isNull() | (mine < other)))

    return pairs.groupBy("seasonId", "teamId", "driver_a", "driver_b").agg(
        F.count(F.lit(1)).alias("races"),
        ahead("position", "a", "b").alias("a_ahead"),
        ahead("position", "b", "a").alias("b_ahead"),
        ahead("grid", "a", "b").alias("a_grid_ahead"),
        ahead("grid", "b", "a").alias("b_grid_ahead"),
    )
