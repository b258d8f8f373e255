"""Running team points per calendar month, kept current from the results stream.

Every result that counts is kept with the team and month it was counted for. A batch takes
back what the versions it replaces had added and adds the new versions, so an amendment or a
late row corrects an old month, and only the months it touches are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.scalars import iso_date, month_start
from paddock.streaming.buckets import BucketTable
from paddock.streaming.ingest import latest_results_stream

_CELLS = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("points", T.DoubleType()), T.StructField("results", T.LongType()),
])


def _cells(spark: SparkSession, state_dir: str) -> BucketTable:
    return BucketTable(spark, f"{state_dir}/team_month_points", _CELLS, F.coalesce(F.year("month"), F.lit(0)))


def points_counted(results: DataFrame, races: DataFrame, constructors: DataFrame, sign: int = 1) -> DataFrame:
    """Points and number of results per constructor name and month of the race date, times ``sign``.

    Results of an unknown race or constructor do not count.
    """
    months = races.select("raceId", month_start(iso_date("date")).alias("month"))
    names = constructors.select("constructorId", "name")
    return (
        results.join(months, "raceId").join(names, "constructorId").groupBy("name", "month")
        .agg((F.sum("points") * sign).alias("points"), (F.count("*") * sign).alias("results"))
    )


def team_month_points_stream(
    spark: SparkSession,
    landing_dir: str,
    races: DataFrame,
    constructors: DataFrame,
    state_dir: str,
    checkpoint_path: str,
) -> None:
    """Process newly landed results files and update the (team, month) cells they affect.

    ``races`` and ``constructors`` must stay as they are for the life of the table: a change
    to them needs a new one.
    """
    cells = _cells(spark, state_dir)

    def update(replaced: DataFrame, current: DataFrame, batch_id: int) -> None:
        change = points_counted(current, races, constructors).unionByName(points_counted(replaced, races, constructors, -1)).persist()
        try:
            years = cells.touched(change)
            total = cells.read(years, before=batch_id).unionByName(change).groupBy("name", "month")
            summed = total.agg(F.sum("points").alias("points"), F.sum("results").alias("results"))
            cells.replace(batch_id, years, summed.filter("results > 0"))
        finally:
            change.unpersist()

    latest_results_stream(spark, landing_dir, f"{state_dir}/results_current", checkpoint_path, on_batch=update)


def current_team_month_points(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current (name, month, points) table."""
    return _cells(spark, state_dir).read().select("name", "month", "points")
