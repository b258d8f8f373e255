"""Reference SQL (DuckDB dialect) for the statistics that have a closed form."""

from __future__ import annotations

from paddock.plans.stats import NUMERIC_FEATURES, TEXT_FEATURES
from paddock.plans.warehouse_sql import STAR_FLATTEN_SQL

_COLS = ("Humidity", "PitstopCount", "TrackTemp")

WEATHER_PITSTOP_CORRELATION_SQL = (
    f"WITH sf AS ({STAR_FLATTEN_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 "
        f"AND regr_syy({b}, {a}) > 0 THEN {'1.0' if a == b else f'corr({b}, {a})'} END AS r FROM sf"
        for a in _COLS for b in _COLS
    )
)

_COMPLETE = (
    f"sf AS ({STAR_FLATTEN_SQL}), cc AS (SELECT * FROM sf WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in (
        "RacePerformanceId", "RaceId", "DriverId", "TeamId", "VenueId", "SeasonId", "ScheduledStart",
        "ScheduledEnd", "StartDate", "EndDate", "IndividualPoints", "FinalPosition",
    ) + NUMERIC_FEATURES + TEXT_FEATURES)
    + ")"
)

DESIGN_MATRIX_ENCODING_SQL = (
    f"WITH {_COMPLETE}, lv AS ("
    + " UNION ALL ".join(
        f"SELECT {i} AS src, '{c}' AS source, CAST({c} AS VARCHAR) AS level, count(*) AS ones FROM cc GROUP BY 3"
        for i, c in enumerate(TEXT_FEATURES)
    )
    + "), kept AS (SELECT * FROM lv WHERE level > (SELECT min(level) FROM lv l2 WHERE l2.src = lv.src)), "
    "num AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(NUMERIC_FEATURES))
    + ") AS t(feature, position)) "
    "SELECT feature, feature AS source, CAST(NULL AS VARCHAR) AS level, CAST(NULL AS BIGINT) AS ones, "
    "CAST(position AS INTEGER) AS position FROM num UNION ALL "
    "SELECT source || '_' || level, source, level, CAST(ones AS BIGINT), "
    f"CAST({len(NUMERIC_FEATURES)} + row_number() OVER (ORDER BY src, level) AS INTEGER) FROM kept"
)

SINGLE_FACTOR_FITS_SQL = (
    f"WITH {_COMPLETE}, "
    + " UNION ALL ".join(
        f"SELECT '{f}' AS factor, CAST({f} AS DOUBLE) AS x, count(*) AS rows FROM cc GROUP BY 2"
        for f in ("GridPosition", "PitstopCount")
    ).join(["g AS (", ")"])
    + ", fits AS ("
    + " UNION ALL ".join(
        f"SELECT '{f}' AS factor, CASE WHEN var_pop({f}) > 0 THEN regr_slope(FinalPosition, {f}) END AS slope, "
        f"CASE WHEN var_pop({f}) > 0 THEN regr_intercept(FinalPosition, {f}) ELSE avg(FinalPosition) END "
        "AS intercept FROM cc"
        for f in ("GridPosition", "PitstopCount")
    )
    + ") SELECT g.factor, g.x, CAST(g.rows AS BIGINT) AS rows, intercept + coalesce(slope, 0) * g.x AS fitted, "
    "intercept, slope FROM g JOIN fits USING (factor)"
)
