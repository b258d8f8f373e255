"""Questions asked of the results over time: what a past report said, and which sessions foretell a race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import iso_date, month_start


def points_as_reported(results: DataFrame, races: DataFrame, constructors: DataFrame) -> DataFrame:
    """Every value that a team's points of a month have had: name, month, points, valid_from, valid_to.

    A report at moment T counts the newest version of each result delivered by then. So a
    version adds its points when it is delivered and takes them back when the next one is.
    A value holds until the delivery that changes it; while a team has no result in a month
    it has no row. The rows valid at T are exactly the report at T.
    """
    versions = results.groupBy("resultId", "delivered").agg(
        F.max_by(F.struct("raceId", "constructorId", "points"), "src_order").alias("v")
    )
    replaced = F.lead("delivered").over(Window.partitionBy("resultId").orderBy("delivered"))
    steps = F.array(
        F.struct(F.col("delivered").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign")),
    )
    steps = versions.withColumn("replaced", replaced).select("v.*", F.inline(steps)).filter("at IS NOT NULL")
    months = races.select("raceId", month_start(iso_date("date")).alias("month"))
    # One row per delivery that touches the team's month, however many results it brings.
    changes = (
        steps.join(months, "raceId").join(constructors.select("constructorId", "name"), "constructorId")
        .groupBy("name", "month", "at").agg(F.sum(F.col("points") * F.col("sign")).alias("points"), F.sum("sign").alias("results"))
    )
    in_time = Window.partitionBy("name", "month").orderBy("at")
    total = F.round(F.sum("points").over(in_time), 3) + 0.0  # no negative zero
    states = changes.select("name", "month", "at", F.when(F.sum("results").over(in_time) > 0, total).alias("points"))
    turns = states.withColumn("before", F.lag("points").over(in_time)).filter(~F.col("points").eqNullSafe(F.col("before")))
    return turns.select(
        "name", "month", "points", F.col("at").alias("valid_from"), F.lead("at").over(in_time).alias("valid_to")
    ).filter("points IS NOT NULL")


def session_race_agreement(session_entries: DataFrame, race_sessions: DataFrame, season_races: DataFrame) -> DataFrame:
    """How well each kind of session foretells the race: seasonId, session, comparisons, mean_agreement.

    Each session of a weekend is compared with its race by Spearman's rank correlation over
    the drivers placed in both. It is undefined for fewer than two such drivers, or if all
    share one rank; undefined comparisons do not count, but their session keeps its row.
    """
    # Spark takes a few narrow columns of a large file for small and would broadcast every session
    # and entry through the driver; the merge joins hold no table in memory.
    sessions = race_sessions.select("raceId", "eventId", F.lower(F.trim("description")).alias("session"))
    races = sessions.filter("session = 'race'").select("raceId", F.col("eventId").alias("race"))
    pairs = sessions.filter("session != 'race'").join(races.hint("merge"), "raceId")
    entries = session_entries.groupBy("eventId", "driverId").agg(F.min_by("position", "src_order").alias("position"))
    entries = entries.filter("position IS NOT NULL")
    placed = pairs.join(entries.withColumnRenamed("position", "x").hint("merge"), "eventId").join(
        entries.select(F.col("eventId").alias("race"), "driverId", F.col("position").alias("y")).hint("merge"), ["race", "driverId"]
    )

    def mean_rank(column: str):
        pair = Window.partitionBy("eventId", "race")
        return F.rank().over(pair.orderBy(column)) + (F.count("*").over(Window.partitionBy("eventId", "race", column)) - 1) / 2

    x, y, n = F.col("x"), F.col("y"), F.count("*")
    spread = lambda a, b: n * F.sum(a * b) - F.sum(a) * F.sum(b)
    ranked = placed.select("eventId", "race", mean_rank("x").alias("x"), mean_rank("y").alias("y"))
    sums = ranked.groupBy("eventId", "race").agg(spread(x, y).alias("xy"), spread(x, x).alias("xx"), spread(y, y).alias("yy"))
    agreement = sums.filter("xx > 0 AND yy > 0").select("eventId", "race", (F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("agreement"))
    seasons = season_races.groupBy("raceId").agg(F.min_by("seasonId", "src_order").alias("seasonId"))
    return (
        pairs.join(agreement.hint("merge"), ["eventId", "race"], "left").join(seasons.hint("merge"), "raceId", "left").groupBy("seasonId", "session")
        .agg(F.count("agreement").alias("comparisons"), F.avg("agreement").alias("mean_agreement"))
    )
