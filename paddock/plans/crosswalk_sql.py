"""Reference SQL (DuckDB) for the crosswalk between the feeds and the standings built on it."""


def _plain(text: str) -> str:
    return f"lower(nfc_normalize(trim(regexp_replace({text}, '\\s+', ' ', 'g'))))"


def _wall_clock(text: str) -> str:
    pattern = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast(regexp_replace({text}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') AS TIMESTAMP) END"


# The clock's offset pattern also fits the end of a plain date, so dates are read apart.
_START, _END = (
    f"CASE WHEN length({c}) = 10 THEN try_cast({c} AS TIMESTAMP) ELSE {_wall_clock(c)} END" for c in ("scheduled", "scheduled_end")
)

_MATCHED = f"""
WITH current AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY delivered DESC, src_order DESC) = 1
), cars AS (
  SELECT s.raceId AS weekend, {_plain("e.driver_name")} AS name, e.position, e.driverId, e.teamId
  FROM session_entries e JOIN race_sessions s USING (eventId)
  WHERE {_plain("s.description")} = 'race' AND driver_name IS NOT NULL
), placed AS (
  SELECT r.raceId, {_plain("d.surname || ', ' || d.forename")} AS name, try_cast(nullif(position, '\\N') AS BIGINT) AS position, driverId, constructorId
  FROM current r JOIN drivers d USING (driverId)
), candidates AS (
  SELECT DISTINCT w.raceId AS weekend, r.raceId, r.src_order AS race_order
  FROM (SELECT raceId, {_START} AS a, {_END} AS b FROM season_races) w
  JOIN races r ON try_cast(r.date AS TIMESTAMP) BETWEEN a - INTERVAL 1 DAY AND b + INTERVAL 1 DAY
), support AS (
  SELECT weekend, raceId, race_order, count(DISTINCT name) AS support,
         (SELECT min(src_order) FROM season_races s WHERE s.raceId = weekend) AS weekend_order
  FROM candidates JOIN cars USING (weekend) JOIN placed USING (raceId, name, position) GROUP BY 1, 2, 3
), matched AS (
  SELECT weekend, raceId, support FROM support
  QUALIFY row_number() OVER (PARTITION BY weekend ORDER BY support DESC, race_order) = 1
      AND row_number() OVER (PARTITION BY raceId ORDER BY support DESC, weekend_order) = 1
)"""

_LINKED = """
SELECT '{kind}' AS kind, event_id, results_id, support FROM (
  SELECT cars.{event} AS event_id, placed.{result} AS results_id, count(DISTINCT raceId) AS support
  FROM matched JOIN cars USING (weekend) JOIN placed USING (raceId, name) WHERE cars.{event} IS NOT NULL GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY support DESC, results_id) = 1"""

FEED_CROSSWALK_SQL = f"""{_MATCHED}
SELECT 'race' AS kind, weekend AS event_id, raceId AS results_id, support FROM matched
UNION ALL {_LINKED.format(kind="driver", event="driverId", result="driverId")}
UNION ALL {_LINKED.format(kind="team", event="teamId", result="constructorId")}"""

MERGED_RACE_RECORDS_SQL = f"""
WITH links AS ({FEED_CROSSWALK_SQL}), entries AS (
  SELECT s.raceId AS event_raceId, e.driverId AS event_driverId, e.position, e.grid, e.laps, a.results_id AS race, b.results_id AS driver
  FROM session_entries e JOIN race_sessions s USING (eventId)
  LEFT JOIN links a ON a.kind = 'race' AND a.event_id = s.raceId LEFT JOIN links b ON b.kind = 'driver' AND b.event_id = e.driverId
  WHERE {_plain("s.description")} = 'race' QUALIFY row_number() OVER (PARTITION BY s.raceId, e.driverId ORDER BY e.src_order) = 1
), newest AS (
  SELECT * REPLACE (try_cast(nullif(position, '\\N') AS BIGINT) AS position) FROM results
  QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY delivered DESC, src_order DESC) = 1
)
SELECT event_raceId, event_driverId, r.raceId AS results_raceId, resultId,
       CASE WHEN resultId IS NULL THEN 'event' WHEN event_raceId IS NULL THEN 'results' ELSE 'both' END AS source,
       coalesce(e.position, r.position) AS position, coalesce(e.grid, r.grid) AS grid, coalesce(e.laps, r.laps) AS laps, points,
       concat_ws(',', CASE WHEN e.position <> r.position THEN 'position' END, CASE WHEN e.grid <> r.grid THEN 'grid' END,
                 CASE WHEN e.laps <> r.laps THEN 'laps' END) AS conflicts
FROM entries e FULL JOIN newest r ON r.raceId = e.race AND r.driverId = e.driver"""

CHAMPIONSHIP_STANDINGS_SQL = f"""{_MATCHED}, numbered AS (
  SELECT seasonId, raceId, row_number() OVER (PARTITION BY seasonId ORDER BY date, raceId) AS race_number
  FROM (SELECT *, (SELECT min_by(seasonId, src_order) FROM season_races s WHERE s.raceId = weekend) AS seasonId FROM matched) JOIN races USING (raceId)
), scored AS (
  SELECT 'drivers' AS championship, seasonId, race_number, driverId AS competitorId, points FROM current JOIN numbered USING (raceId)
  UNION ALL SELECT 'teams', seasonId, race_number, constructorId, points FROM current JOIN numbered USING (raceId)
), totals AS (
  SELECT championship, seasonId, n.race_number, n.raceId, competitorId,
         coalesce((SELECT sum(points) FROM scored s WHERE s.championship = c.championship AND s.seasonId = c.seasonId
                   AND s.competitorId = c.competitorId AND s.race_number <= n.race_number), 0)::DOUBLE AS points
  FROM (SELECT DISTINCT championship, seasonId, competitorId FROM scored) c JOIN numbered n USING (seasonId)
)
SELECT *, rank() OVER (PARTITION BY championship, seasonId, race_number ORDER BY points DESC) AS standing FROM totals"""
