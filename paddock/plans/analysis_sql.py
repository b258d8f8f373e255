"""Reference SQL (DuckDB) for past reports and for the agreement of sessions with races."""

POINTS_AS_REPORTED_SQL = r"""
WITH versions AS (
  SELECT *, lead(delivered) OVER (PARTITION BY resultId ORDER BY delivered, src_order) AS replaced FROM results
), counted AS (
  SELECT c.name, date_trunc('month', CASE WHEN regexp_full_match(r.date, '\d{4}-\d{2}-\d{2}') THEN try_cast(r.date AS DATE) END)::DATE AS month,
         points, delivered, replaced
  FROM versions v JOIN races r USING (raceId) JOIN constructors c USING (constructorId)
), moments AS (
  SELECT name, month, delivered AS t FROM counted UNION SELECT name, month, replaced FROM counted WHERE replaced IS NOT NULL
), reports AS (
  SELECT m.name, m.month, t, round(sum(points), 3) AS points
  FROM moments m LEFT JOIN counted c ON c.name = m.name AND c.month IS NOT DISTINCT FROM m.month AND delivered <= t AND (replaced IS NULL OR replaced > t)
  GROUP BY ALL
), turns AS (
  SELECT * FROM reports QUALIFY points IS DISTINCT FROM lag(points) OVER (PARTITION BY name, month ORDER BY t)
)
SELECT name, month, points, valid_from, valid_to FROM (
  SELECT *, t AS valid_from, lead(t) OVER (PARTITION BY name, month ORDER BY t) AS valid_to FROM turns)
WHERE points IS NOT NULL"""

SESSION_RACE_AGREEMENT_SQL = """
WITH pairs AS (
  SELECT s.raceId, s.eventId, lower(trim(s.description)) AS session, r.eventId AS race
  FROM race_sessions s JOIN race_sessions r USING (raceId) WHERE lower(trim(r.description)) = 'race' AND lower(trim(s.description)) <> 'race'
), placed AS (
  SELECT eventId, driverId, position FROM session_entries
  QUALIFY row_number() OVER (PARTITION BY eventId, driverId ORDER BY src_order) = 1
), both_placed AS (
  SELECT p.eventId, p.race, a.position AS x, b.position AS y FROM pairs p JOIN placed a ON a.eventId = p.eventId
  JOIN placed b ON b.eventId = p.race AND b.driverId = a.driverId WHERE a.position IS NOT NULL AND b.position IS NOT NULL
), ranked AS (
  SELECT a.eventId, a.race,
         (SELECT count(*) FILTER (b.x < a.x) + (count(*) FILTER (b.x = a.x) + 1) / 2 FROM both_placed b WHERE b.eventId = a.eventId AND b.race = a.race) AS x,
         (SELECT count(*) FILTER (b.y < a.y) + (count(*) FILTER (b.y = a.y) + 1) / 2 FROM both_placed b WHERE b.eventId = a.eventId AND b.race = a.race) AS y
  FROM both_placed a
), agreed AS (
  SELECT eventId, race, corr(x, y) AS agreement FROM ranked GROUP BY ALL HAVING count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
)
SELECT (SELECT arg_min(seasonId, src_order) FROM season_races s WHERE s.raceId = p.raceId) AS seasonId, session,
       count(agreement) AS comparisons, avg(agreement) AS mean_agreement
FROM pairs p LEFT JOIN agreed USING (eventId, race) GROUP BY 1, 2"""
