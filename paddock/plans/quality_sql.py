"""Reference SQL (DuckDB dialect) for the feed-validation reports."""

from __future__ import annotations

from paddock.plans.warehouse_sql import _DEC, _INT, _MATCH_CTE, STAR_VIEW_SQL

_N = "'\\N'"


def _int_text(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(nullif({c}, {_N}), '{_INT}') THEN CAST(trim({c}) AS BIGINT) END)"


def _dec_text(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(nullif({c}, {_N}), '{_DEC}') THEN CAST(trim({c}) AS DOUBLE) END)"


RESULTS_TYPED_CAST_SQL = (
    "SELECT resultId, raceId, driverId, constructorId, grid, "
    f"{_int_text('position')} AS position, points, laps, nullif(time, {_N}) AS time, "
    f"{_int_text('fastestLap')} AS fastestLap, {_dec_text('fastestLapSpeed')} AS fastestLapSpeed, "
    "delivered, src_order FROM results"
)


def _failures(c: str, typed: str) -> str:
    missing = f"({c} IS NULL OR {c} = {_N})"
    return (
        f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS cells, "
        f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE NOT {missing} AND {typed} IS NULL) AS BIGINT) AS failures FROM results"
    )


RESULTS_CAST_FAILURES_SQL = " UNION ALL ".join(
    [
        _failures("position", _int_text("position")),
        _failures("fastestLap", _int_text("fastestLap")),
        _failures("fastestLapSpeed", _dec_text("fastestLapSpeed")),
    ]
)

DUPLICATE_DELIVERY_AUDIT_SQL = (
    "WITH c AS (SELECT resultId, count(*) AS copies, min(delivered) AS first_delivered, "
    "max(delivered) AS last_delivered FROM results GROUP BY resultId HAVING count(*) > 1), "
    "v AS (SELECT resultId, count(*) AS versions FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, "
    "grid, position, points, laps, time, fastestLap, fastestLapSpeed FROM results) GROUP BY resultId) "
    "SELECT c.resultId, CAST(copies AS BIGINT) AS copies, CAST(versions AS BIGINT) AS versions, first_delivered, "
    "last_delivered FROM c JOIN v USING (resultId)"
)

RESULTS_LATEST_SQL = (
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY resultId "
    "ORDER BY delivered DESC, src_order DESC) AS rn FROM results) WHERE rn = 1"
)

UNMATCHED_ENTRIES_SQL = (
    f"WITH {_MATCH_CTE}, ev AS (SELECT eventId AS ev_id, raceId AS ev_race FROM race_sessions "
    "WHERE description = 'Race'), "
    "k AS (SELECT DISTINCT r.raceId AS k_race, d.surname || ', ' || d.forename AS k_name FROM results r "
    "JOIN drivers d ON r.driverId = d.driverId WHERE d.surname IS NOT NULL AND d.forename IS NOT NULL), "
    "b AS (SELECT e.src_order, e.eventId, e.driverId, e.driver_name, m.src_order AS m_order, m.ws, m.we, "
    "m.matched_raceId FROM session_entries e JOIN ev ON e.eventId = ev.ev_id "
    "LEFT JOIN matched m ON ev.ev_race = m.raceId), "
    "r AS (SELECT b.src_order, b.eventId, b.driverId, CASE WHEN m_order IS NULL OR ws IS NULL OR we IS NULL "
    "THEN 'no_schedule' WHEN matched_raceId IS NULL THEN 'no_results_race' WHEN k.k_race IS NULL "
    "THEN 'no_driver_match' END AS reason FROM b LEFT JOIN k ON b.matched_raceId = k.k_race "
    "AND b.driver_name = k.k_name) "
    "SELECT * FROM r WHERE reason IS NOT NULL"
)

TEAM_NAME_HISTORY_SQL = (
    "SELECT teamId, team_name, CAST(count(*) AS BIGINT) AS rows, min(src_order) AS first_src_order, "
    "max(src_order) AS last_src_order FROM team_positions GROUP BY 1, 2"
)

WEEKEND_COVERAGE_SQL = (
    f"WITH {_MATCH_CTE}, "
    "ev AS (SELECT CASE WHEN count(we - ws) > 0 THEN 'event_only' ELSE 'event_unscheduled' END AS feed, "
    "CAST(min(coalesce(year(ws), year(we))) AS INTEGER) AS year FROM matched GROUP BY raceId "
    "HAVING max(candidates) = 0), "
    "ro AS (SELECT 'results_only' AS feed, CAST(r.year AS INTEGER) AS year FROM races r WHERE NOT EXISTS ("
    "SELECT 1 FROM sr WHERE CASE WHEN regexp_full_match(r.date, '^\\d{4}-\\d{2}-\\d{2}$') "
    "THEN CAST(try_cast(r.date AS DATE) AS TIMESTAMP) END BETWEEN sr.ws AND sr.we)) "
    "SELECT feed, year, CAST(count(*) AS BIGINT) AS weekends FROM (SELECT * FROM ev UNION ALL SELECT * FROM ro) "
    "GROUP BY 1, 2"
)

_RACE_DAYS = (
    "race_days AS (SELECT raceId, CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN try_cast(date AS DATE) END AS race_day FROM races)"
)

LATE_DELIVERY_PROFILE_SQL = (
    f"WITH {_RACE_DAYS}, d AS (SELECT DISTINCT * EXCLUDE (src_order) FROM results), "
    "x AS (SELECT CAST(delivered AS DATE) AS delivery_day, race_day, "
    "CAST(delivered AS DATE) - race_day - 1 AS late FROM d LEFT JOIN race_days USING (raceId)) "
    "SELECT delivery_day, count(*) AS results, count(*) FILTER (late > 0) AS late_results, "
    "min(late) FILTER (late > 0) AS min_days_late, avg(late) FILTER (late > 0) AS avg_days_late, "
    "max(late) FILTER (late > 0) AS max_days_late, "
    "CAST(date_trunc('month', min(race_day) FILTER (late > 0)) AS DATE) AS oldest_month FROM x GROUP BY 1"
)

POINTS_SOURCE_RECONCILIATION_SQL = (
    f"WITH {_RACE_DAYS}, cur AS ({RESULTS_LATEST_SQL}), sv AS ({STAR_VIEW_SQL}), "
    "s AS (SELECT c.name AS n, year(race_day) AS y, sum(cur.points) AS p FROM cur LEFT JOIN constructors c "
    "ON c.constructorId = cur.constructorId LEFT JOIN race_days r ON r.raceId = cur.raceId GROUP BY 1, 2), "
    "w AS (SELECT TeamName AS n, year(ScheduledStart) AS y, sum(IndividualPoints) AS p FROM sv GROUP BY 1, 2), "
    "k AS (SELECT n, y FROM s UNION SELECT n, y FROM w) "
    "SELECT k.n AS TeamName, k.y AS Year, coalesce(s.p, 0.0) AS source_points, coalesce(w.p, 0.0) AS warehouse_points, "
    "coalesce(w.p, 0.0) - coalesce(s.p, 0.0) AS difference FROM k "
    "LEFT JOIN s ON s.n IS NOT DISTINCT FROM k.n AND s.y IS NOT DISTINCT FROM k.y "
    "LEFT JOIN w ON w.n IS NOT DISTINCT FROM k.n AND w.y IS NOT DISTINCT FROM k.y"
)


def _ahead(a: str, b: str) -> str:
    return f"count(*) FILTER (coalesce({a}, 1e9) < coalesce({b}, 1e9))"


TEAMMATE_COMPARISON_SQL = (
    "WITH s AS (SELECT raceId, seasonId FROM season_races "
    "QUALIFY row_number() OVER (PARTITION BY raceId ORDER BY src_order) = 1), "
    "e AS (SELECT e.*, s.seasonId FROM session_entries e JOIN race_sessions r ON r.eventId = e.eventId "
    "AND r.description = 'Race' LEFT JOIN s ON s.raceId = r.raceId "
    "QUALIFY row_number() OVER (PARTITION BY e.eventId, e.driverId ORDER BY e.src_order) = 1) "
    "SELECT a.seasonId, a.teamId, a.driverId AS driver_a, b.driverId AS driver_b, count(*) AS races, "
    f"{_ahead('a.position', 'b.position')} AS a_ahead, {_ahead('b.position', 'a.position')} AS b_ahead, "
    f"{_ahead('a.grid', 'b.grid')} AS a_grid_ahead, {_ahead('b.grid', 'a.grid')} AS b_grid_ahead "
    "FROM e a JOIN e b ON a.eventId = b.eventId AND a.teamId = b.teamId AND a.driverId < b.driverId GROUP BY 1, 2, 3, 4"
)
