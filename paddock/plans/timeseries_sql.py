"""Reference SQL (DuckDB dialect) for the dense monthly series and fixed-order forecasts."""

from __future__ import annotations

from paddock.plans.timeseries import DEFAULT_PATCH
from paddock.plans.warehouse_sql import STAR_FLATTEN_SQL

_MONTHS = (
    "months AS (SELECT strftime(m, '%Y-%m') AS ym FROM generate_series(TIMESTAMP '2005-01-01', "
    "TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) AS t(m))"
)


def _dense(key: str) -> str:
    return (
        f"WITH sf AS ({STAR_FLATTEN_SQL}), {_MONTHS}, "
        f"keys AS (SELECT DISTINCT {key} AS k FROM sf WHERE {key} IS NOT NULL), "
        f"sums AS (SELECT {key} AS k, strftime(ScheduledStart, '%Y-%m') AS ym, sum(IndividualPoints) AS p FROM sf "
        f"WHERE {key} IS NOT NULL AND ScheduledStart IS NOT NULL GROUP BY 1, 2) "
        f"SELECT keys.k AS {key}, months.ym AS YearMonth, CAST(coalesce(sums.p, 0) AS DOUBLE) AS IndividualPoints "
        "FROM keys CROSS JOIN months LEFT JOIN sums ON sums.k = keys.k AND sums.ym = months.ym"
    )


MONTHLY_POINTS_SERIES_SQL = _dense("TeamName")
DRIVER_MONTHLY_POINTS_SERIES_SQL = _dense("DriverName")

RECENT_SERIES_WINDOW_SQL = (
    f"SELECT * FROM ({MONTHLY_POINTS_SERIES_SQL}) WHERE YearMonth BETWEEN '2021-01' AND '2023-12'"
)

SEASONAL_NAIVE_FORECAST_SQL = (
    f"SELECT TeamName, '2024-' || substr(YearMonth, 6, 2) AS YearMonth, CAST(substr(YearMonth, 6, 2) AS INTEGER) "
    "AS step, CASE WHEN CAST(substr(YearMonth, 6, 2) AS INTEGER) IN (1, 2) THEN 0.0 ELSE IndividualPoints END "
    f"AS forecast FROM ({MONTHLY_POINTS_SERIES_SQL}) WHERE YearMonth LIKE '2023-%'"
)

DRIFT_FORECAST_SQL = (
    f"WITH s AS ({MONTHLY_POINTS_SERIES_SQL}), e AS (SELECT TeamName, arg_min(IndividualPoints, YearMonth) AS y1, "
    "arg_max(IndividualPoints, YearMonth) AS yT, count(*) AS n FROM s GROUP BY 1), "
    "h AS (SELECT * FROM generate_series(1, 12) AS t(step)) "
    "SELECT TeamName, '2024-' || lpad(CAST(step AS VARCHAR), 2, '0') AS YearMonth, CAST(step AS INTEGER) AS step, "
    "CASE WHEN step IN (1, 2) THEN 0.0 ELSE yT + step * (yT - y1) / (n - 1) END AS forecast FROM e CROSS JOIN h"
)

_PATCH_VALUES = ", ".join(f"('{m}', {float(v)})" for m, v in DEFAULT_PATCH)


def series_year_patch_sql(team: str) -> str:
    """The single-team patched series for ``team`` with the default years and patch."""
    return (
        f"WITH sf AS ({STAR_FLATTEN_SQL}), {_MONTHS}, "
        "sums AS (SELECT strftime(ScheduledStart, '%Y-%m') AS ym, coalesce(sum(IndividualPoints), 0) AS p FROM sf "
        f"WHERE TeamName = '{team}' AND ScheduledStart IS NOT NULL GROUP BY 1), "
        f"patch AS (SELECT * FROM (VALUES {_PATCH_VALUES}) AS t(ym, p)), "
        "rows AS (SELECT ym, p FROM sums WHERE substr(ym, 1, 4) NOT IN ('2007', '2021') UNION ALL "
        "SELECT ym, p FROM patch) "
        f"SELECT '{team}' AS TeamName, months.ym AS YearMonth, CAST(coalesce(rows.p, 0) AS DOUBLE) "
        "AS IndividualPoints FROM months LEFT JOIN rows ON rows.ym = months.ym"
    )


SERIES_YEAR_PATCH_SQL = series_year_patch_sql("Aurelion Velocity")

FORECAST_BACKTEST_SQL = (
    f"WITH s AS (SELECT TeamName, CAST(YearMonth[1:4] AS INTEGER) AS y, CAST(YearMonth[6:7] AS INTEGER) AS m, "
    f"IndividualPoints AS p FROM ({MONTHLY_POINTS_SERIES_SQL})), "
    "f AS (SELECT a.TeamName, 'seasonal_naive' AS model, a.y, a.m, a.p, b.p AS fc FROM s a JOIN s b "
    "ON b.TeamName = a.TeamName AND b.y = a.y - 1 AND b.m = a.m UNION ALL "
    "SELECT a.TeamName, 'drift', a.y, a.m, a.p, t.p + a.m * (t.p - o.p) / ((a.y - 2005) * 12 - 1) FROM s a JOIN s t "
    "ON t.TeamName = a.TeamName AND t.y = a.y - 1 AND t.m = 12 JOIN s o ON o.TeamName = a.TeamName AND o.y = 2005 "
    "AND o.m = 1), e AS (SELECT *, CASE WHEN m <= 2 THEN 0 ELSE fc END - p AS err FROM f) "
    "SELECT TeamName, model, y AS Year, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse, avg(err) AS bias "
    "FROM e GROUP BY 1, 2, 3"
)

COMPLETE_ROWS_POINTS_SERIES_SQL = (
    f"WITH whole AS ({MONTHLY_POINTS_SERIES_SQL}), c AS (SELECT TeamName, strftime(ScheduledStart, '%Y-%m') AS YearMonth, "
    f"sum(IndividualPoints) AS p FROM (SELECT * FROM ({STAR_FLATTEN_SQL}) WHERE COLUMNS(*) IS NOT NULL) GROUP BY 1, 2) "
    "SELECT TeamName, YearMonth, coalesce(c.p, 0.0) AS IndividualPoints, "
    "whole.IndividualPoints - coalesce(c.p, 0.0) AS lost_points FROM whole LEFT JOIN c USING (TeamName, YearMonth)"
)
