"""Reference SQL (DuckDB dialect) for the warehouse builders.

Each constant states, in plain SQL over the raw feeds registered as views under
their names, what one builder returns. The test suite runs them in DuckDB and
compares the results with the Spark plans. They are written independently of the
Spark code: the range match is a plain theta join and "first" is ``row_number``.
"""

from __future__ import annotations

_WALL = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?)?$"
_INT = r"[+-]?[0-9]+"
_DEC = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _wall(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_WALL}') THEN try_cast(regexp_extract({c}, '{_WALL}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({c}, '{_WALL}', 2), ''), '00:00:00') AS TIMESTAMP) END)"
    )


def _dec(c: str, t: str = "DECIMAL(38,9)") -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_DEC}') THEN try_cast(trim({c}) AS {t}) END)"


def _int(c: str, t: str = "DECIMAL(38,9)") -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_INT}') THEN try_cast(trim({c}) AS {t}) END)"


def _duration(c: str) -> str:
    g = f"string_split(replace({c}, '+', ''), ':')"
    p = f"string_split({c}, ':')"
    return (
        f"CAST(round(1000 * (CASE WHEN {c} IS NULL THEN NULL "
        f"WHEN contains({c}, '+') THEN (CASE WHEN len({g}) = 1 THEN {_dec(g + '[1]')} "
        f"WHEN len({g}) = 2 THEN {_int(g + '[1]')} * 60 + {_dec(g + '[2]')} END) "
        f"ELSE (CASE WHEN len({p}) = 3 THEN {_int(p + '[1]')} * 3600 + {_int(p + '[2]')} * 60 + {_dec(p + '[3]')} END) "
        f"END)) AS BIGINT)"
    )


def _format(ms: str) -> str:
    h = f"CAST(floor({ms} / 3600000) AS BIGINT)"
    m = f"CAST(floor((({ms} % 3600000) + 3600000) % 3600000 / 60000) AS BIGINT)"
    s = f"CAST(floor((({ms} % 60000) + 60000) % 60000 / 1000) AS BIGINT)"
    f = f"((({ms} % 1000) + 1000) % 1000)"
    return (
        f"(CASE WHEN {ms} IS NULL THEN NULL WHEN {h} > 0 THEN printf('%02d:%02d:%02d.%03d', {h}, {m}, {s}, {f}) "
        f"ELSE printf('%02d:%02d.%03d', {m}, {s}, {f}) END)"
    )


def _nul(c: str) -> str:
    return f"nullif({c}, '\\N')"


DURATION_PARSE_SQL = f"SELECT src_order, time, {_duration('time')} AS ms FROM session_entries"

SCHEDULE_WALL_CLOCK_SQL = (
    f"SELECT eventId, {_wall('scheduled')} AS scheduled_at, {_wall('scheduled_end')} AS scheduled_end_at "
    "FROM race_sessions"
)

_SEEDS = (
    "('Racing Point', 'Great Britain', 'GBR', 1), ('Renault', 'France', 'FRA', 2), "
    "('Toro Rosso', 'Italy', 'ITA', 3), ('Sauber', 'Switzerland', 'CHE', 4), "
    "('BMW Sauber', 'Switzerland', 'CHE', 5), ('Lotus', 'Great Britain', 'GBR', 6), "
    "('Lotus F1', 'Great Britain', 'GBR', 7), ('Marussia', 'Great Britain', 'GBR', 8), "
    "('Spyker', 'Great Britain', 'GBR', 9), ('Virgin', 'Great Britain', 'GBR', 10)"
)


def _first(table: str, key: str, where: str = "TRUE") -> str:
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src_order) AS rn "
        f"FROM {table} WHERE {where}) WHERE rn = 1)"
    )


DRIVER_DIM_SQL = (
    "SELECT driverId AS DriverId, driver_name AS DriverName, driver_gender AS Gender, "
    "driver_nationality AS Nationality, driver_country_code AS CountryCode "
    f"FROM {_first('session_entries', 'driverId')}"
)

VENUE_DIM_SQL = (
    "SELECT venueId AS VenueId, name AS Name, city AS City, country AS Country, country_code AS CountryCode, "
    "venue_length AS Length, curves_left AS CurvesLeft, curves_right AS CurvesRight, coordinates AS Coordinates, "
    f"laps AS Laps FROM {_first('race_venues', 'venueId')}"
)

_TEAMS_CTE = (
    f"tfeed AS (SELECT teamId AS TeamId, team_name AS TeamName, team_nationality AS Nationality, "
    f"team_country_code AS CountryCode FROM {_first('team_positions', 'teamId')}), "
    "tmax AS (SELECT max(try_cast(nullif(regexp_extract(teamId, '(\\d+)', 1), '') AS BIGINT)) AS m FROM team_positions), "
    f"tseed AS (SELECT * FROM (VALUES {_SEEDS}) AS s(TeamName, Nationality, CountryCode, i)), "
    "teams AS (SELECT TeamId, TeamName, Nationality, CountryCode FROM tfeed UNION ALL "
    "SELECT 'ef:team:' || CAST(coalesce(m, 0) + i AS VARCHAR), TeamName, Nationality, CountryCode FROM tseed, tmax)"
)

TEAM_DIM_SQL = f"WITH {_TEAMS_CTE} SELECT * FROM teams"

SEASON_DIM_SQL = (
    f"SELECT seasonId AS SeasonId, description AS Description, {_wall('scheduled')} AS StartDate, "
    f"{_wall('scheduled_end')} AS EndDate FROM {_first('seasons', 'seasonId')}"
)

RACE_EVENT_DIM_SQL = (
    f"SELECT raceId AS RaceId, description AS Description, {_wall('scheduled')} AS ScheduledStart, "
    f"{_wall('scheduled_end')} AS ScheduledEnd, status AS Status, air_temperature AS AirTemp, "
    "track_temperature AS TrackTemp, humidity AS Humidity, weather AS Weather "
    f"FROM {_first('race_sessions', 'raceId', "description = 'Race'")}"
)

_MATCH_CTE = (
    f"sr AS (SELECT src_order, raceId, seasonId, {_wall('scheduled')} - INTERVAL 1 DAY AS ws, "
    f"{_wall('scheduled_end')} + INTERVAL 1 DAY AS we FROM season_races), "
    "rc AS (SELECT raceId AS rid, src_order AS ro, CAST(try_cast(date AS DATE) AS TIMESTAMP) AS d FROM races "
    "WHERE regexp_full_match(date, '^\\d{4}-\\d{2}-\\d{2}$')), "
    "cand AS (SELECT sr.src_order, rc.rid, rc.ro FROM sr JOIN rc ON rc.d >= sr.ws AND rc.d <= sr.we), "
    "agg AS (SELECT src_order, count(*) AS n, arg_min(rid, ro) AS mrid FROM cand GROUP BY src_order), "
    "matched AS (SELECT sr.*, coalesce(agg.n, 0) AS candidates, agg.mrid AS matched_raceId "
    "FROM sr LEFT JOIN agg USING (src_order))"
)

RACE_DATE_MATCH_SQL = (
    f"WITH {_MATCH_CTE} SELECT src_order, raceId, ws AS window_start, we AS window_end, "
    "CAST(candidates AS BIGINT) AS candidates, matched_raceId FROM matched"
)

_FACT_CTE = (
    f"{_MATCH_CTE}, {_TEAMS_CTE}, "
    "ev AS (SELECT eventId AS ev_id, raceId AS ev_race FROM race_sessions WHERE description = 'Race'), "
    "rs AS (SELECT r.raceId AS r_race, d.surname || ', ' || d.forename AS r_name, t.TeamId AS r_team, "
    "r.fastestLap AS r_fl, r.fastestLapSpeed AS r_fls, r.points AS r_points, r.time AS r_time, "
    "r.src_order AS r_order FROM results r LEFT JOIN constructors c ON r.constructorId = c.constructorId "
    "LEFT JOIN drivers d ON r.driverId = d.driverId LEFT JOIN teams t ON c.name = t.TeamName), "
    "j AS (SELECT e.src_order AS e_order, e.driverId AS e_driver, e.position AS e_pos, e.grid AS e_grid, "
    "e.laps AS e_laps, e.pitstop_count AS e_pits, e.fastest_lap_time AS e_flt, e.status AS e_status, "
    "ev.ev_race, m.seasonId AS m_season, m.src_order AS sr_order, rs.*, v.venueId AS v_venue, "
    "v.src_order AS v_order FROM session_entries e LEFT JOIN ev ON e.eventId = ev.ev_id "
    "LEFT JOIN matched m ON ev.ev_race = m.raceId "
    "LEFT JOIN rs ON m.matched_raceId = rs.r_race AND e.driver_name = rs.r_name "
    "LEFT JOIN race_venues v ON ev.ev_race = v.raceId), "
    f"p AS (SELECT *, {_duration(_nul('r_time'))} AS own FROM j), "
    "w AS (SELECT ev_race AS w_race, own AS win FROM (SELECT ev_race, own, row_number() OVER (PARTITION BY ev_race "
    "ORDER BY e_order, sr_order NULLS FIRST, r_order NULLS FIRST, v_order NULLS FIRST) AS rn FROM p "
    "WHERE e_pos = 1 AND own IS NOT NULL AND ev_race IS NOT NULL) WHERE rn = 1), "
    "tot AS (SELECT p.*, CASE WHEN own IS NULL OR win IS NULL THEN NULL WHEN e_pos = 1 THEN own "
    "ELSE win + own END AS total_ms FROM p LEFT JOIN w ON p.ev_race = w.w_race), "
    "fact AS (SELECT coalesce(ev_race, 'nan') || coalesce(e_driver, 'nan') || coalesce(r_team, 'nan') "
    "AS RacePerformanceId, "
    f"{_nul('ev_race')} AS RaceId, {_nul('e_driver')} AS DriverId, {_nul('r_team')} AS TeamId, "
    f"{_nul('v_venue')} AS VenueId, {_nul('m_season')} AS SeasonId, {_nul('r_fl')} AS FastestLap, "
    f"{_nul('e_flt')} AS FastestLapTime, {_dec(_nul('r_fls'), 'DOUBLE')} AS FastestLapSpeed, "
    "e_laps AS TotalLaps, e_pos AS FinalPosition, e_grid AS GridPosition, r_points AS IndividualPoints, "
    f"e_pits AS PitstopCount, {_format('total_ms')} AS ActualTotalRaceTime, {_nul('e_status')} AS Status FROM tot)"
)

FACT_TABLE_SQL = f"WITH {_FACT_CTE} SELECT * FROM fact"

RACE_ONLY_FACT_SQL = f"WITH {_FACT_CTE} SELECT * FROM fact WHERE RaceId IS NOT NULL"

_DIMS_CTE = (
    f"ddim AS ({DRIVER_DIM_SQL}), vdim AS ({VENUE_DIM_SQL}), sdim AS ({SEASON_DIM_SQL}), "
    f"rdim AS ({RACE_EVENT_DIM_SQL})"
)

_STAR_SELECT = (
    "SELECT f.RacePerformanceId, f.RaceId, f.DriverId, f.TeamId, f.VenueId, f.SeasonId, f.FastestLap, "
    "f.FastestLapTime, f.FastestLapSpeed, f.TotalLaps, f.FinalPosition, f.GridPosition, f.IndividualPoints, "
    "f.PitstopCount, f.ActualTotalRaceTime, f.Status AS Status_x, d.DriverName, d.Gender, "
    "d.Nationality AS Nationality_x, d.CountryCode AS CountryCode_x, t.TeamName, t.Nationality AS Nationality_y, "
    "t.CountryCode AS CountryCode_y, r.Description AS Description_x, r.ScheduledStart, r.ScheduledEnd, "
    "r.Status AS Status_y, r.AirTemp, r.TrackTemp, r.Humidity, r.Weather, s.Description AS Description_y, "
    "s.StartDate, s.EndDate, v.Name, v.City, v.Country, v.CountryCode, v.Length, v.CurvesLeft, v.CurvesRight, "
    "v.Coordinates, v.Laps FROM fact f "
)


def _star(kind: str) -> str:
    return (
        f"WITH {_FACT_CTE}, {_DIMS_CTE} {_STAR_SELECT}"
        f"{kind} JOIN ddim d ON f.DriverId = d.DriverId {kind} JOIN teams t ON f.TeamId = t.TeamId "
        f"{kind} JOIN rdim r ON f.RaceId = r.RaceId {kind} JOIN sdim s ON f.SeasonId = s.SeasonId "
        f"{kind} JOIN vdim v ON f.VenueId = v.VenueId"
    )


STAR_FLATTEN_SQL = _star("INNER")
STAR_VIEW_SQL = _star("LEFT")

RACE_TIME_RECONSTRUCTION_SQL = (
    f"WITH p AS (SELECT src_order, resultId, raceId, position, {_duration(_nul('time'))} AS own FROM results), "
    "w AS (SELECT raceId AS w_race, arg_min(own, src_order) AS win FROM p WHERE position = '1' AND own IS NOT NULL "
    "GROUP BY raceId), "
    "t AS (SELECT p.*, CASE WHEN own IS NULL OR raceId IS NULL OR win IS NULL THEN NULL WHEN position = '1' "
    "THEN own ELSE win + own END AS total_ms FROM p LEFT JOIN w ON p.raceId = w.w_race) "
    f"SELECT src_order, resultId, raceId, total_ms, {_format('total_ms')} AS total_time FROM t"
)

DRIVER_NAME_MATCH_SQL = (
    "WITH e AS (SELECT driver_name, count(*) AS entries FROM session_entries WHERE driver_name IS NOT NULL "
    "GROUP BY driver_name), d AS (SELECT surname || ', ' || forename AS n, count(*) AS c FROM drivers "
    "WHERE surname IS NOT NULL AND forename IS NOT NULL GROUP BY 1) "
    "SELECT e.driver_name, CAST(e.entries AS BIGINT) AS entries, CAST(coalesce(d.c, 0) AS BIGINT) AS result_drivers "
    "FROM e LEFT JOIN d ON e.driver_name = d.n"
)

CONSTRUCTOR_NAME_MATCH_SQL = (
    f"WITH t AS (SELECT team_name, count(*) AS c FROM {_first('team_positions', 'teamId')} GROUP BY team_name) "
    "SELECT c.constructorId, c.name, CAST(coalesce(t.c, 0) AS BIGINT) AS team_ids FROM constructors c "
    "LEFT JOIN t ON c.name = t.team_name"
)

_BUILDS = (
    ("fact_table", FACT_TABLE_SQL), ("driver_dim", DRIVER_DIM_SQL), ("venue_dim", VENUE_DIM_SQL),
    ("team_dim", TEAM_DIM_SQL), ("season_dim", SEASON_DIM_SQL), ("race_event_dim", RACE_EVENT_DIM_SQL),
)


def _counts(col: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS {col} FROM ({sql})" for name, sql in _BUILDS
    )


STAR_SCHEMA_LOAD_SQL = _counts("rows_loaded")
STAR_TABLE_ROWS_SQL = _counts("rows")
