"""Reference SQL (DuckDB dialect) for the dashboard reports, over the raw feeds.

Every report is a plain GROUP BY over the star view's SQL; ranks use SQL ``RANK``.
The distinct-driver estimate has no exact SQL statement and is checked against an
exact count within its error bound instead.
"""

from __future__ import annotations

from paddock.plans.warehouse_sql import STAR_VIEW_SQL, TEAM_DIM_SQL, SEASON_DIM_SQL

_SV = f"WITH sv AS ({STAR_VIEW_SQL}) "

_TEAM_AGGS = (
    "sum(IndividualPoints) AS total_points, avg(FinalPosition) AS avg_finish, avg(GridPosition) AS avg_grid, "
    "avg(PitstopCount) AS avg_pitstops"
)
_DRIVER_AGGS = f"{_TEAM_AGGS}, max(FastestLapSpeed) AS max_lap_speed, avg(FastestLapSpeed) AS avg_lap_speed"

TEAM_POINTS_BY_YEAR_SQL = (
    f"{_SV}SELECT TeamName, CAST(year(EndDate) AS INTEGER) AS Year, sum(IndividualPoints) AS Points "
    "FROM sv GROUP BY 1, 2"
)

TEAM_KPI_SQL = f"{_SV}SELECT TeamName, {_TEAM_AGGS} FROM sv GROUP BY 1"

TEAM_KPI_ALL_SEASONS_SQL = f"{_SV}SELECT Description_y AS Season, TeamName, {_TEAM_AGGS} FROM sv GROUP BY 1, 2"

DRIVER_KPI_SQL = (
    f"{_SV}, a AS (SELECT DriverName, Nationality_x AS Nationality, {_DRIVER_AGGS} FROM sv GROUP BY 1, 2) "
    "SELECT *, CAST(rank() OVER (ORDER BY avg_lap_speed DESC NULLS LAST) AS INTEGER) AS speed_rank FROM a"
)

DRIVER_KPI_ALL_SEASONS_SQL = (
    f"{_SV}, a AS (SELECT Description_y AS Season, TeamName, DriverName, Nationality_x AS Nationality, "
    f"{_DRIVER_AGGS} FROM sv GROUP BY 1, 2, 3, 4) "
    "SELECT *, CAST(rank() OVER (PARTITION BY Season, TeamName ORDER BY avg_lap_speed DESC NULLS LAST) AS INTEGER) "
    "AS speed_rank FROM a"
)

POINTS_PER_MONTH_OF_YEAR_SQL = (
    f"{_SV}SELECT TeamName, CAST(month(ScheduledStart) AS INTEGER) AS Month, sum(IndividualPoints) AS Points "
    "FROM sv GROUP BY 1, 2"
)

POINTS_PER_COUNTRY_SQL = f"{_SV}SELECT Country, TeamName, sum(IndividualPoints) AS Points FROM sv GROUP BY 1, 2"

MONTHLY_BEST_FINISH_SQL = (
    f"{_SV}SELECT DriverName, CAST(month(ScheduledStart) AS INTEGER) AS Month, min(FinalPosition) AS BestFinish "
    "FROM sv WHERE DriverName IS NOT NULL GROUP BY 1, 2"
)

LAP_SPEED_BY_COUNTRY_SQL = (
    f"{_SV}SELECT DriverName, Country, min(FastestLapSpeed) AS MinLapSpeed FROM sv GROUP BY 1, 2"
)

SELECTOR_MEMBERS_SQL = (
    f"SELECT DISTINCT 'team' AS selector, TeamName AS member FROM ({TEAM_DIM_SQL}) "
    f"UNION SELECT DISTINCT 'season', Description FROM ({SEASON_DIM_SQL})"
)

_KPI_LONG = (
    "SELECT TeamName, 'total_points' AS measure, 1 AS measure_order, CAST(total_points AS DOUBLE) AS value FROM k "
    "UNION ALL SELECT TeamName, 'avg_finish', 2, avg_finish FROM k "
    "UNION ALL SELECT TeamName, 'avg_grid', 3, avg_grid FROM k "
    "UNION ALL SELECT TeamName, 'avg_pitstops', 4, avg_pitstops FROM k"
)

MEASURE_VALUES_UNPIVOT_SQL = f"WITH k AS ({TEAM_KPI_SQL}) {_KPI_LONG}"

DASHBOARD_TEAM_VIEW_SQL = (
    f"WITH k AS ({TEAM_KPI_SQL}), y AS ({TEAM_POINTS_BY_YEAR_SQL}), m AS ({POINTS_PER_MONTH_OF_YEAR_SQL}), "
    f"c AS ({POINTS_PER_COUNTRY_SQL}), kl AS ({_KPI_LONG}) "
    "SELECT 'team_points_by_year' AS report, TeamName AS team, CAST(Year AS VARCHAR) AS member, 'Points' AS measure, "
    "Points AS value FROM y "
    "UNION ALL SELECT 'team_kpi', TeamName, TeamName, measure, value FROM kl "
    "UNION ALL SELECT 'points_per_month_of_year', TeamName, CAST(Month AS VARCHAR), 'Points', Points FROM m "
    "UNION ALL SELECT 'points_per_country', TeamName, Country, 'Points', Points FROM c"
)

DASHBOARD_DRIVER_VIEW_SQL = (
    f"WITH d AS ({DRIVER_KPI_SQL}), b AS ({MONTHLY_BEST_FINISH_SQL}), s AS ({LAP_SPEED_BY_COUNTRY_SQL}) "
    "SELECT 'driver_kpi' AS report, DriverName AS driver, Nationality AS member, 'total_points' AS measure, "
    "CAST(total_points AS DOUBLE) AS value FROM d "
    "UNION ALL SELECT 'driver_kpi', DriverName, Nationality, 'avg_finish', avg_finish FROM d "
    "UNION ALL SELECT 'driver_kpi', DriverName, Nationality, 'avg_grid', avg_grid FROM d "
    "UNION ALL SELECT 'driver_kpi', DriverName, Nationality, 'avg_pitstops', avg_pitstops FROM d "
    "UNION ALL SELECT 'driver_kpi', DriverName, Nationality, 'max_lap_speed', max_lap_speed FROM d "
    "UNION ALL SELECT 'driver_kpi', DriverName, Nationality, 'avg_lap_speed', avg_lap_speed FROM d "
    "UNION ALL SELECT 'driver_kpi', DriverName, Nationality, 'speed_rank', CAST(speed_rank AS DOUBLE) FROM d "
    "UNION ALL SELECT 'monthly_best_finish', DriverName, CAST(Month AS VARCHAR), 'BestFinish', "
    "CAST(BestFinish AS DOUBLE) FROM b "
    "UNION ALL SELECT 'lap_speed_by_country', DriverName, Country, 'MinLapSpeed', MinLapSpeed FROM s"
)

DISTINCT_DRIVERS_PER_TEAM_EXACT_SQL = (
    f"{_SV}SELECT TeamName, CAST(count(DISTINCT DriverId) AS DOUBLE) AS drivers_estimate FROM sv GROUP BY 1"
)
