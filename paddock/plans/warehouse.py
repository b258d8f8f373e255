"""Star-schema builders: reconcile the two feeds into one fact and five dimensions.

The results feed and the event feed share no identifier. Races are matched by
date (the first results race, in file order, inside the padded weekend window),
drivers by ``"Surname, Forename"`` text and teams by name. Each builder is one
lazy plan; nothing is collected to the driver.

Shuffle plan of the fact, which is the only large table:

1. entries join the per-session weekend facts on ``eventId`` (the weekend side is
   pre-joined among the small event tables, so the entries are shuffled once);
2. the weekend side brings along the results of its matched race, a few dozen, and each
   entry picks those of its driver's name, so the entries are not shuffled again for them;
3. the winner time per race is a window over the race's rows, which reuses the
   rows of step 2 instead of recomputing them for an aggregate joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalars import (
    MISSING_TOKEN,
    composite_key,
    decimal_text,
    format_duration,
    full_name,
    iso_date,
    naive_timestamp,
    parse_duration,
)
from paddock.operators.aggregates import dedup_first, mint_ids
from paddock.operators.cleaning import drop_empty_rows
from paddock.operators.joins import first_range_match, left_join_spread
from paddock.operators.windows import gap_to_absolute
from paddock.sources.feeds import inline_rows

Feeds = Mapping[str, DataFrame]
Star = dict[str, DataFrame]

# Teams that the results feed knows but the event feed lacks, appended to the
# team dimension under newly numbered ids: (name, nationality, country code).
DEFAULT_TEAM_SEEDS: tuple[tuple[str, str, str], ...] = (
    ("Racing Point", "Great Britain", "GBR"),
    ("Renault", "France", "FRA"),
    ("Toro Rosso", "Italy", "ITA"),
    ("Sauber", "Switzerland", "CHE"),
    ("BMW Sauber", "Switzerland", "CHE"),
    ("Lotus", "Great Britain", "GBR"),
    ("Lotus F1", "Great Britain", "GBR"),
    ("Marussia", "Great Britain", "GBR"),
    ("Spyker", "Great Britain", "GBR"),
    ("Virgin", "Great Britain", "GBR"),
)
DEFAULT_TEAM_PREFIX = "ef:team:"

# The session description that marks a race.
RACE_SESSION = "Race"

FACT_COLUMNS = (
    "RacePerformanceId", "RaceId", "DriverId", "TeamId", "VenueId", "SeasonId", "FastestLap",
    "FastestLapTime", "FastestLapSpeed", "TotalLaps", "FinalPosition", "GridPosition", "IndividualPoints",
    "PitstopCount", "ActualTotalRaceTime", "Status",
)


# --------------------------------------------------------------------------- dims


def build_dimension(
    df: DataFrame,
    keep: Sequence[str],
    renames: Mapping[str, str],
    order_by: str = "src_order",
    derive: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Project, keep the first row per key (first column of ``keep``), rename, derive, drop empty rows."""
    first = dedup_first(df.select(*keep, order_by), keep[0], order_by).drop(order_by)
    out = first.select(*[F.col(c).alias(renames.get(c, c)) for c in keep])
    if derive:
        out = out.withColumns(dict(derive))
    return drop_empty_rows(out)


def driver_dim(session_entries: DataFrame) -> DataFrame:
    """Drivers of every session type, first entry row per driver id, text unchanged."""
    return build_dimension(
        session_entries,
        ["driverId", "driver_name", "driver_gender", "driver_nationality", "driver_country_code"],
        {
            "driverId": "DriverId", "driver_name": "DriverName", "driver_gender": "Gender",
            "driver_nationality": "Nationality", "driver_country_code": "CountryCode",
        },
    )


def venue_dim(race_venues: DataFrame) -> DataFrame:
    """Venues, first weekend row per venue id; ``Laps`` is that first weekend's distance."""
    return build_dimension(
        race_venues,
        ["venueId", "name", "city", "country", "country_code", "venue_length", "curves_left", "curves_right",
         "coordinates", "laps"],
        {
            "venueId": "VenueId", "name": "Name", "city": "City", "country": "Country",
            "country_code": "CountryCode", "venue_length": "Length", "curves_left": "CurvesLeft",
            "curves_right": "CurvesRight", "coordinates": "Coordinates", "laps": "Laps",
        },
    )


def team_dim(
    team_positions: DataFrame,
    seeds: Sequence[tuple[str, str | None, str | None]] = DEFAULT_TEAM_SEEDS,
    prefix: str = DEFAULT_TEAM_PREFIX,
) -> DataFrame:
    """Event-feed teams (first row per team id) plus seeded teams under minted ids.

    Seeded team i gets ``prefix + (m + i)``, m being the largest first-digit-run
    number of any feed team id. Seeds are appended even when the name exists.
    """
    feed = build_dimension(
        team_positions,
        ["teamId", "team_name", "team_nationality", "team_country_code"],
        {"teamId": "TeamId", "team_name": "TeamName", "team_nationality": "Nationality",
         "team_country_code": "CountryCode"},
    )
    if not seeds:
        return feed
    seeded = inline_rows(
        team_positions.sparkSession,
        [(i, n, nat, cc) for i, (n, nat, cc) in enumerate(seeds)],
        "seed_order int, TeamName string, Nationality string, CountryCode string",
    )
    return extend_dimension(feed, team_positions.select(F.col("teamId").alias("TeamId")), seeded, "TeamId",
                            prefix, "seed_order")


def extend_dimension(
    dim: DataFrame, existing_ids: DataFrame, new_rows: DataFrame, key: str, prefix: str, order_by: str
) -> DataFrame:
    """Append ``new_rows`` to a deduplicated dimension under freshly minted ids.

    The ids continue after the largest number found in ``existing_ids[key]`` (all
    ids of the source, not only the kept ones), in ``order_by`` order. Whether a
    new member's name is already present is not checked: it is appended anyway.
    """
    minted = mint_ids(existing_ids, new_rows, key, prefix, order_by)
    return dim.unionByName(minted.select(*dim.columns))


def season_dim(seasons: DataFrame) -> DataFrame:
    """Seasons, first row per season id, start and end read as wall-clock timestamps."""
    return build_dimension(
        seasons,
        ["seasonId", "description", "scheduled", "scheduled_end"],
        {"seasonId": "SeasonId", "description": "Description", "scheduled": "StartDate",
         "scheduled_end": "EndDate"},
        derive={"StartDate": naive_timestamp("StartDate"), "EndDate": naive_timestamp("EndDate")},
    )


def race_event_dim(race_sessions: DataFrame) -> DataFrame:
    """Race sessions only (description exactly 'Race'), first row per weekend id."""
    return build_dimension(
        race_sessions.filter(F.col("description") == RACE_SESSION),
        ["raceId", "description", "scheduled", "scheduled_end", "status", "air_temperature",
         "track_temperature", "humidity", "weather"],
        {
            "raceId": "RaceId", "description": "Description", "scheduled": "ScheduledStart",
            "scheduled_end": "ScheduledEnd", "status": "Status", "air_temperature": "AirTemp",
            "track_temperature": "TrackTemp", "humidity": "Humidity", "weather": "Weather",
        },
        derive={"ScheduledStart": naive_timestamp("ScheduledStart"), "ScheduledEnd": naive_timestamp("ScheduledEnd")},
    )


# ---------------------------------------------------------------- reconciliation


def weekend_matches(season_races: DataFrame, races: DataFrame, pad_days: int = 1) -> DataFrame:
    """Each weekend schedule row with its first results race inside the padded window.

    Columns: src_order, raceId, seasonId, window_start, window_end, candidates,
    matched_raceId.
    """
    weekends = season_races.select(
        "src_order", "raceId", "seasonId",
        naive_timestamp("scheduled").alias("__start"), naive_timestamp("scheduled_end").alias("__end"),
    )
    points = races.select(iso_date("date").alias("__date"), F.col("raceId").alias("__race"), F.col("src_order").alias("__o"))
    m = first_range_match(weekends, points, "__start", "__end", "__date", "__race", "__o", "src_order",
                          pad_days=pad_days, out_prefix="window")
    return m.select(
        "src_order", "raceId", "seasonId", "window_start", "window_end",
        F.col("window_candidates").alias("candidates"), F.col("window_value").alias("matched_raceId"),
    )


def race_date_match(season_races: DataFrame, races: DataFrame, pad_days: int = 1) -> DataFrame:
    """Weekend schedule rows matched to results races (see ``weekend_matches``)."""
    return weekend_matches(season_races, races, pad_days).drop("seasonId")


def driver_names(drivers: DataFrame) -> DataFrame:
    """Results-feed drivers with the composed ``Surname, Forename`` name."""
    return drivers.select("driverId", full_name("surname", "forename").alias("driver_name"))


def constructor_teams(constructors: DataFrame, teams: DataFrame) -> DataFrame:
    """The team ids whose name is exactly the constructor's: constructorId, TeamId (null if none)."""
    return left_join_spread(
        constructors.select("constructorId", F.col("name").alias("__cname")),
        teams.select(F.col("TeamName").alias("__tname"), "TeamId"),
        ["__cname"], ["__tname"],
    ).select("constructorId", "TeamId")


def results_side(results: DataFrame, constructors: DataFrame, drivers: DataFrame, teams: DataFrame) -> DataFrame:
    """Results with their constructor's team ids (by exact name) and composed driver name.

    The name match is done on the constructors first: that table has one row per
    team, so the results are joined on ``constructorId`` only, and AQE may
    broadcast the small mapping instead of shuffling the results by a hot name.
    """
    team_ids = constructor_teams(constructors, teams).withColumnRenamed("constructorId", "__cid")
    names = driver_names(drivers).withColumnRenamed("driverId", "__did")
    out = left_join_spread(results, team_ids, ["constructorId"], ["__cid"]).drop("__cid")
    out = left_join_spread(out, names, ["driverId"], ["__did"]).drop("__did")
    return out


def weekend_side(race_sessions: DataFrame, season_races: DataFrame, races: DataFrame, race_venues: DataFrame) -> DataFrame:
    """Per race session: race id, season, matched results race and venue.

    Duplicate weekend rows (two seasons, or a venue listed twice) fan out exactly
    as consecutive left joins would. All inputs here are per-weekend tables, far
    smaller than the entries.
    """
    sessions = race_sessions.filter(F.col("description") == RACE_SESSION).select("eventId", F.col("raceId").alias("RaceId"))
    sr = weekend_matches(season_races, races).select(
        F.col("raceId").alias("__sr_race"), F.col("src_order").alias("__sr_order"),
        F.col("seasonId").alias("SeasonId"), "matched_raceId",
    )
    venues = race_venues.select(F.col("raceId").alias("__v_race"), F.col("venueId").alias("VenueId"),
                                F.col("src_order").alias("__v_order"))
    wk = sr.join(venues, sr["__sr_race"] == venues["__v_race"], "full_outer").withColumn(
        "__wk_race", F.coalesce("__sr_race", "__v_race")
    ).drop("__sr_race", "__v_race")
    return left_join_spread(sessions, wk, ["RaceId"], ["__wk_race"]).drop("__wk_race")


def _reconciled(feeds: Feeds, teams: DataFrame) -> DataFrame:
    """Entries joined to their weekend and results rows, before the fact projection."""
    entries = feeds["session_entries"].select(
        F.col("eventId").alias("__e_event"), F.col("driverId").alias("DriverId"),
        F.col("driver_name").alias("__e_name"), F.col("position").alias("FinalPosition"),
        F.col("grid").alias("GridPosition"), F.col("laps").alias("TotalLaps"),
        F.col("pitstop_count").alias("PitstopCount"), F.col("fastest_lap_time").alias("FastestLapTime"),
        F.col("status").alias("Status"), F.col("src_order").alias("__e_order"),
    )
    wk = weekend_side(feeds["race_sessions"], feeds["season_races"], feeds["races"], feeds["race_venues"])
    res = results_side(feeds["results"], feeds["constructors"], feeds["drivers"], teams).select(
        F.col("raceId").alias("__r_race"), F.col("driver_name").alias("__r_name"), "TeamId",
        F.col("fastestLap").alias("FastestLap"), F.col("fastestLapSpeed").alias("__r_speed"),
        F.col("points").alias("IndividualPoints"), F.col("time").alias("__r_time"),
        F.col("src_order").alias("__r_order"),
    )
    found = [c for c in res.columns if c not in ("__r_race", "__r_name")]
    by_race = res.filter("__r_race IS NOT NULL AND __r_name IS NOT NULL").groupBy("__r_race").agg(
        F.collect_list(F.struct("__r_name", *found)).alias("__results")
    )
    wk = left_join_spread(wk, by_race, ["matched_raceId"], ["__r_race"])
    # Every entry has an eventId, so this join has no NULL-key skew.
    joined = entries.join(wk, entries["__e_event"] == wk["eventId"], "left").drop("eventId")
    own = F.filter("__results", lambda r: r["__r_name"] == F.col("__e_name"))
    rows = joined.select(*[c for c in joined.columns if c != "__results"], F.explode_outer(own).alias("__result"))
    return rows.select("*", *[F.col(f"__result.{c}").alias(c) for c in found]).drop("__result")


def fact_table(feeds: Feeds, teams: DataFrame | None = None, races_only: bool = False) -> DataFrame:
    """The 16-column fact: one row per session entry, fanned out only by repeated right keys.

    Non-race entries are kept with NULL race, team, venue and season unless
    ``races_only``. Whole cells equal to ``\\N`` become NULL and the columns are
    cast to the fact schema, cells that do not convert becoming NULL.
    """
    if teams is None:
        teams = team_dim(feeds["team_positions"])
    rows = _reconciled(feeds, teams)
    if races_only:
        rows = rows.filter(F.col("RaceId").isNotNull())
    rows = rows.withColumn("__own_ms", parse_duration(F.nullif(F.col("__r_time"), F.lit(MISSING_TOKEN))))
    # The winner time of a race is that of its first position-1 row in (entry,
    # weekend, results, venue) file order; the others add their gap to it.
    rows = gap_to_absolute(rows, "RaceId", "FinalPosition", "__own_ms",
                           ["__e_order", "__sr_order", "__r_order", "__v_order"], out="__total_ms")

    def clean(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(MISSING_TOKEN))

    return rows.select(
        composite_key("RaceId", "DriverId", "TeamId").alias("RacePerformanceId"),
        clean("RaceId").alias("RaceId"),
        clean("DriverId").alias("DriverId"),
        clean("TeamId").alias("TeamId"),
        clean("VenueId").alias("VenueId"),
        clean("SeasonId").alias("SeasonId"),
        clean("FastestLap").alias("FastestLap"),
        clean("FastestLapTime").alias("FastestLapTime"),
        decimal_text(clean("__r_speed")).alias("FastestLapSpeed"),
        F.col("TotalLaps").cast("long"),
        F.col("FinalPosition").cast("long"),
        F.col("GridPosition").cast("long"),
        F.col("IndividualPoints").cast("double"),
        F.col("PitstopCount").cast("long"),
        format_duration(F.col("__total_ms")).alias("ActualTotalRaceTime"),
        clean("Status").alias("Status"),
    )


def build_star(feeds: Feeds, seeds=DEFAULT_TEAM_SEEDS, prefix: str = DEFAULT_TEAM_PREFIX) -> Star:
    """All six warehouse tables as lazy DataFrames."""
    teams = team_dim(feeds["team_positions"], seeds, prefix)
    return {
        "fact_table": fact_table(feeds, teams),
        "driver_dim": driver_dim(feeds["session_entries"]),
        "venue_dim": venue_dim(feeds["race_venues"]),
        "team_dim": teams,
        "season_dim": season_dim(feeds["seasons"]),
        "race_event_dim": race_event_dim(feeds["race_sessions"]),
    }


# ------------------------------------------------------------------------- star

# Dimension -> (fact key, columns renamed as the flattened star names them).
STAR_DIMENSIONS: dict[str, tuple[str, dict[str, str]]] = {
    "driver_dim": ("DriverId", {"DriverName": "DriverName", "Gender": "Gender", "Nationality": "Nationality_x",
                                "CountryCode": "CountryCode_x"}),
    "team_dim": ("TeamId", {"TeamName": "TeamName", "Nationality": "Nationality_y", "CountryCode": "CountryCode_y"}),
    "race_event_dim": ("RaceId", {"Description": "Description_x", "ScheduledStart": "ScheduledStart",
                                  "ScheduledEnd": "ScheduledEnd", "Status": "Status_y", "AirTemp": "AirTemp",
                                  "TrackTemp": "TrackTemp", "Humidity": "Humidity", "Weather": "Weather"}),
    "season_dim": ("SeasonId", {"Description": "Description_y", "StartDate": "StartDate", "EndDate": "EndDate"}),
    "venue_dim": ("VenueId", {"Name": "Name", "City": "City", "Country": "Country", "CountryCode": "CountryCode",
                              "Length": "Length", "CurvesLeft": "CurvesLeft", "CurvesRight": "CurvesRight",
                              "Coordinates": "Coordinates", "Laps": "Laps"}),
}
STAR_COLUMNS = tuple(c if c != "Status" else "Status_x" for c in FACT_COLUMNS) + tuple(
    v for _, (_, cols) in STAR_DIMENSIONS.items() for v in cols.values()
)


def _dimension_side(star: Star, name: str, dedup: bool) -> DataFrame:
    key, cols = STAR_DIMENSIONS[name]
    dim = star[name]
    if dedup:
        # The builders already give one row per key; a dimension loaded from
        # elsewhere may not, and must never multiply a fact.
        dim = dim.groupBy(key).agg(*[F.any_value(c).alias(c) for c in cols])
    return dim.select(F.col(key).alias(f"__k_{name}"), *[F.col(c).alias(v) for c, v in cols.items()])


def star_flatten(star: Star) -> DataFrame:
    """Inner-join the fact to all five dimensions: 43 columns, orphan facts dropped."""
    out = star["fact_table"].withColumnRenamed("Status", "Status_x")
    # Drivers last, as in the view: most facts have no more than a driver and are dropped before.
    for name, (key, _) in reversed(STAR_DIMENSIONS.items()):
        side = _dimension_side(star, name, dedup=False)
        out = out.join(side, out[key] == side[f"__k_{name}"], "inner").drop(f"__k_{name}")
    return out.select(*STAR_COLUMNS)


def needed_dimensions(fields: Sequence[str]) -> list[str]:
    """The dimensions that hold any of the requested star columns."""
    return [n for n, (_, cols) in STAR_DIMENSIONS.items() if set(cols.values()) & set(fields)]


def star_view(star: Star, fields: Sequence[str] | None = None, dedup: bool = False) -> DataFrame:
    """Every fact row once, left-joined to the dimensions, unmatched members NULL.

    With ``fields`` only the dimensions holding them are joined (Spark keeps an
    unused left join, so this is where join elimination happens) and only those
    columns are returned. ``dedup=True`` takes each dimension one row per key first,
    for dimensions not built by this module.
    """
    names = list(STAR_DIMENSIONS) if fields is None else needed_dimensions(fields)
    out = star["fact_table"].withColumnRenamed("Status", "Status_x")
    if fields is not None:
        # The joins hash whole rows to spread those without a key, which would keep every column of the
        # fact. One number takes the place of the columns not asked for, so that equal rows stay apart.
        own = [c for c in out.columns if c in {*fields, *(STAR_DIMENSIONS[n][0] for n in names)}]
        out = out.select(*own, F.xxhash64("DriverId", "FinalPosition", "GridPosition", "TotalLaps").alias("__fact"))
    # Drivers last: only they add text to every fact, which each later join would shuffle.
    for name in reversed(names):
        key = STAR_DIMENSIONS[name][0]
        out = left_join_spread(out, _dimension_side(star, name, dedup), [key], [f"__k_{name}"]).drop(f"__k_{name}")
    if fields is None:
        return out.select(*STAR_COLUMNS)
    return out.select(*fields)


def race_only_fact(feeds: Feeds) -> DataFrame:
    """The fact restricted to race-session entries (non-NULL RaceId)."""
    return fact_table(feeds, races_only=True)


def read_star_feeds(spark: SparkSession, feeds_dir: str) -> Star:
    """Read the ten feeds in ``feeds_dir`` and build the star."""
    from paddock.sources.feeds import read_feeds

    return build_star(read_feeds(spark, feeds_dir))
