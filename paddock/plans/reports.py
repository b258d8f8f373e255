"""Dashboard reports over the star view.

Each report joins only the dimensions it needs (``star_view(fields=...)``),
applies the shared team / season selection, and aggregates with built-in
functions. Aggregates skip NULL values, and a NULL member (a fact with no team,
season, venue ...) forms its own group, as on the dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_desc
from paddock.plans.warehouse import Star, star_view
from paddock.session import checkpoint_root

TEAM_MEASURES = ("total_points", "avg_finish", "avg_grid", "avg_pitstops")
DRIVER_MEASURES = TEAM_MEASURES + ("max_lap_speed", "avg_lap_speed", "speed_rank")


def selected_view(star: Star, fields: Sequence[str], team: str | None = None, season: str | None = None) -> DataFrame:
    """Star view restricted to the selected team and season (None keeps all)."""
    need = list(dict.fromkeys(list(fields) + (["TeamName"] if team is not None else [])
                              + (["Description_y"] if season is not None else [])))
    return _filter(star_view(star, need), team, season)


def _team_aggs() -> list[Column]:
    return [
        F.sum("IndividualPoints").alias("total_points"),
        F.avg("FinalPosition").alias("avg_finish"),
        F.avg("GridPosition").alias("avg_grid"),
        F.avg("PitstopCount").alias("avg_pitstops"),
    ]


def _driver_aggs() -> list[Column]:
    return _team_aggs() + [
        F.max("FastestLapSpeed").alias("max_lap_speed"),
        F.avg("FastestLapSpeed").alias("avg_lap_speed"),
    ]


_TEAM_FIELDS = ["TeamName", "IndividualPoints", "FinalPosition", "GridPosition", "PitstopCount"]
_DRIVER_FIELDS = ["DriverName", "Nationality_x", "IndividualPoints", "FinalPosition", "GridPosition",
                  "PitstopCount", "FastestLapSpeed"]


def _filter(view: DataFrame, team: str | None = None, season: str | None = None) -> DataFrame:
    """Keep the selected team and season; None keeps all (exact text comparison)."""
    if team is not None:
        view = view.filter(F.col("TeamName") == F.lit(team))
    if season is not None:
        view = view.filter(F.col("Description_y") == F.lit(season))
    return view


def points_by_year_of(view: DataFrame) -> DataFrame:
    return view.groupBy("TeamName", F.year("EndDate").alias("Year")).agg(F.sum("IndividualPoints").alias("Points"))


def team_kpi_of(view: DataFrame) -> DataFrame:
    return view.groupBy("TeamName").agg(*_team_aggs())


def driver_kpi_of(view: DataFrame) -> DataFrame:
    agg = view.groupBy("DriverName", F.col("Nationality_x").alias("Nationality")).agg(*_driver_aggs())
    return rank_desc(agg, "avg_lap_speed", alias="speed_rank")


def points_per_month_of(view: DataFrame) -> DataFrame:
    return view.groupBy("TeamName", F.month("ScheduledStart").alias("Month")).agg(
        F.sum("IndividualPoints").alias("Points")
    )


def points_per_country_of(view: DataFrame) -> DataFrame:
    return view.groupBy("Country", "TeamName").agg(F.sum("IndividualPoints").alias("Points"))


def best_finish_of(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("DriverName").isNotNull())
        .groupBy("DriverName", F.month("ScheduledStart").alias("Month"))
        .agg(F.min("FinalPosition").alias("BestFinish"))
    )


def lap_speed_of(view: DataFrame) -> DataFrame:
    return view.groupBy("DriverName", "Country").agg(F.min("FastestLapSpeed").alias("MinLapSpeed"))


def team_points_by_year(star: Star, team: str | None = None) -> DataFrame:
    """Points per team and calendar year of the season's end date; no season filter."""
    return points_by_year_of(selected_view(star, ["TeamName", "EndDate", "IndividualPoints"], team=team))


def team_kpi(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """Per team: total points, average finish, grid position and pit stops."""
    return team_kpi_of(selected_view(star, _TEAM_FIELDS, team, season))


def team_kpi_all_seasons(star: Star) -> DataFrame:
    """``team_kpi`` for every season selection at once."""
    view = star_view(star, _TEAM_FIELDS + ["Description_y"])
    return view.groupBy(F.col("Description_y").alias("Season"), "TeamName").agg(*_team_aggs())


def driver_kpi(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """Per driver and nationality: team measures plus lap speeds, ranked by average speed."""
    return driver_kpi_of(selected_view(star, _DRIVER_FIELDS, team, season))


def driver_kpi_all_seasons(star: Star) -> DataFrame:
    """``driver_kpi`` for every team and season selection, ranked within each selection."""
    agg = (
        star_view(star, _DRIVER_FIELDS + ["TeamName", "Description_y"])
        .groupBy(F.col("Description_y").alias("Season"), "TeamName", "DriverName",
                 F.col("Nationality_x").alias("Nationality"))
        .agg(*_driver_aggs())
    )
    return rank_desc(agg, "avg_lap_speed", by=["Season", "TeamName"], alias="speed_rank")


def points_per_month_of_year(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """Points per team and month of year (1-12) of the race start; years fall together."""
    return points_per_month_of(selected_view(star, ["TeamName", "ScheduledStart", "IndividualPoints"], team, season))


def points_per_country(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """Points per venue country and team."""
    return points_per_country_of(selected_view(star, ["Country", "TeamName", "IndividualPoints"], team, season))


def monthly_best_finish(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """Lowest finishing position per named driver and month of year."""
    return best_finish_of(selected_view(star, ["DriverName", "ScheduledStart", "FinalPosition"], team, season))


def lap_speed_by_country(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """Minimum fastest-lap speed per driver and venue country (the sheet's own choice)."""
    return lap_speed_of(selected_view(star, ["DriverName", "Country", "FastestLapSpeed"], team, season))


def selector_members(star: Star) -> DataFrame:
    """Members offered by the team and season selectors."""
    teams = star["team_dim"].select(F.lit("team").alias("selector"), F.col("TeamName").alias("member"))
    seasons = star["season_dim"].select(F.lit("season").alias("selector"), F.col("Description").alias("member"))
    return teams.unionByName(seasons).distinct()


def measure_values(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                   name: str = "measure", order: str = "measure_order", value: str = "value") -> DataFrame:
    """Chosen measures as labelled, ordered name/value rows (one row per id and measure)."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias(name), F.lit(i + 1).alias(order), F.col(m).cast("double").alias(value))
        for i, m in enumerate(measures)
    ])
    return df.select(*ids, F.explode(pairs).alias("__m")).select(
        *ids, F.col(f"__m.{name}").alias(name), F.col(f"__m.{order}").alias(order), F.col(f"__m.{value}").alias(value)
    )


def measure_values_unpivot(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """The team KPI card as four labelled measure rows per team."""
    return measure_values(team_kpi(star, team, season), ["TeamName"], TEAM_MEASURES)


_TEAM_VIEW_FIELDS = ["TeamName", "EndDate", "ScheduledStart", "Country", "IndividualPoints",
                     "FinalPosition", "GridPosition", "PitstopCount"]
_DRIVER_VIEW_FIELDS = ["DriverName", "Nationality_x", "ScheduledStart", "Country", "IndividualPoints",
                       "FinalPosition", "GridPosition", "PitstopCount", "FastestLapSpeed"]


def _long(rows: DataFrame, report: str, owner: str, member, measures: Sequence[tuple[str, Column]]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), v.cast("double").alias("value")) for m, v in measures])
    return rows.select(
        F.lit(report).alias("report"), F.col(owner).alias("__owner"), member.cast("string").alias("member"),
        F.explode(pairs).alias("__m"),
    ).select("report", "__owner", "member", "__m.measure", "__m.value")


def dashboard_team_view(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """One team-and-season selection driving the four team sheets, as one long table.

    All four sheets are grouping sets of one aggregation over one star view, whose (small)
    result is checkpointed, so the fact is built and shuffled once. The by-year sheet ignores the season: it sums
    every row of the team, the others only the selected season's rows.
    """
    fields = _TEAM_VIEW_FIELDS + (["Description_y"] if season is not None else [])
    base = selected_view(star, fields, team).select(
        "TeamName", F.year("EndDate").alias("Year"), F.month("ScheduledStart").alias("Month"), "Country",
        "IndividualPoints", "FinalPosition", "GridPosition", "PitstopCount",
        (F.col("Description_y") == F.lit(season) if season is not None else F.lit(True)).alias("__sel"),
    )
    sel = F.col("__sel") == F.lit(True)
    agg = base.groupingSets(
        [["TeamName", "Year"], ["TeamName"], ["TeamName", "Month"], ["TeamName", "Country"]],
        "TeamName", "Year", "Month", "Country",
    ).agg(
        F.grouping("Year").alias("__gy"), F.grouping("Month").alias("__gm"), F.grouping("Country").alias("__gc"),
        F.sum("IndividualPoints").alias("all_points"),
        F.count(F.when(sel, 1)).alias("__n"),
        F.sum(F.when(sel, F.col("IndividualPoints"))).alias("total_points"),
        F.avg(F.when(sel, F.col("FinalPosition"))).alias("avg_finish"),
        F.avg(F.when(sel, F.col("GridPosition"))).alias("avg_grid"),
        F.avg(F.when(sel, F.col("PitstopCount"))).alias("avg_pitstops"),
    )
    checkpoint_root(agg.sparkSession)
    agg = agg.checkpoint(eager=True)
    by_year = agg.filter(F.col("__gy") == 0)
    chosen = agg.filter(F.col("__n") > 0)
    months = chosen.filter(F.col("__gm") == 0)
    countries = chosen.filter(F.col("__gc") == 0)
    kpi = chosen.filter((F.col("__gy") == 1) & (F.col("__gm") == 1) & (F.col("__gc") == 1))
    out = (
        _long(by_year, "team_points_by_year", "TeamName", F.col("Year"), [("Points", F.col("all_points"))])
        .unionByName(_long(kpi, "team_kpi", "TeamName", F.col("TeamName"),
                           [(m, F.col(m)) for m in TEAM_MEASURES]))
        .unionByName(_long(months, "points_per_month_of_year", "TeamName", F.col("Month"),
                           [("Points", F.col("total_points"))]))
        .unionByName(_long(countries, "points_per_country", "TeamName", F.col("Country"),
                           [("Points", F.col("total_points"))]))
    )
    return out.withColumnRenamed("__owner", "team").select("report", "team", "member", "measure", "value")


def dashboard_driver_view(star: Star, team: str | None = None, season: str | None = None) -> DataFrame:
    """One team-and-season selection driving the three driver sheets, as one long table.

    The three sheets are grouping sets of one aggregation; its (small) result is
    checkpointed once, then ranked and unpivoted.
    """
    base = selected_view(star, _DRIVER_VIEW_FIELDS, team, season).select(
        "DriverName", F.col("Nationality_x").alias("Nationality"), F.month("ScheduledStart").alias("Month"),
        "Country", "IndividualPoints", "FinalPosition", "GridPosition", "PitstopCount", "FastestLapSpeed",
    )
    agg = base.groupingSets(
        [["DriverName", "Nationality"], ["DriverName", "Month"], ["DriverName", "Country"]],
        "DriverName", "Nationality", "Month", "Country",
    ).agg(
        F.grouping("Nationality").alias("__gn"), F.grouping("Month").alias("__gm"),
        F.grouping("Country").alias("__gc"), *_driver_aggs(),
        F.min("FinalPosition").alias("BestFinish"), F.min("FastestLapSpeed").alias("MinLapSpeed"),
    )
    checkpoint_root(agg.sparkSession)
    agg = agg.checkpoint(eager=True)
    kpi = rank_desc(agg.filter(F.col("__gn") == 0), "avg_lap_speed", alias="speed_rank", materialize=False)
    best = agg.filter((F.col("__gm") == 0) & F.col("DriverName").isNotNull())
    speed = agg.filter(F.col("__gc") == 0)
    out = (
        _long(kpi, "driver_kpi", "DriverName", F.col("Nationality"), [(m, F.col(m)) for m in DRIVER_MEASURES])
        .unionByName(_long(best, "monthly_best_finish", "DriverName", F.col("Month"),
                           [("BestFinish", F.col("BestFinish"))]))
        .unionByName(_long(speed, "lap_speed_by_country", "DriverName", F.col("Country"),
                           [("MinLapSpeed", F.col("MinLapSpeed"))]))
    )
    return out.withColumnRenamed("__owner", "driver").select("report", "driver", "member", "measure", "value")


def distinct_drivers_per_team_approx(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct drivers per team (NULL drivers not counted)."""
    view = star_view(star, ["TeamName", "DriverId"])
    return view.groupBy("TeamName").agg(F.approx_count_distinct("DriverId", rsd).cast("double").alias("drivers_estimate"))
