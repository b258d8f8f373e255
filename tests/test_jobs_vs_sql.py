"""Each job against its reference SQL in DuckDB, on a scale folder and on the odd tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_frame
from paddock import jobs
from paddock.plans import analysis_sql as AS
from paddock.plans import crosswalk_sql as CS
from paddock.plans import quality_sql as QS
from paddock.plans import reports_sql as RS
from paddock.plans import timeseries_sql as TS
from paddock.plans import warehouse_sql as WS

CASES = {
    "feed_crosswalk": (jobs.feed_crosswalk, CS.FEED_CROSSWALK_SQL),
    "championship_standings": (jobs.championship_standings, CS.CHAMPIONSHIP_STANDINGS_SQL),
    "merged_race_records": (jobs.merged_race_records, CS.MERGED_RACE_RECORDS_SQL),
    "points_as_reported": (jobs.points_as_reported, AS.POINTS_AS_REPORTED_SQL),
    "session_race_agreement": (jobs.session_race_agreement, AS.SESSION_RACE_AGREEMENT_SQL),
    "duration_parse": (jobs.duration_parse, WS.DURATION_PARSE_SQL),
    "schedule_wall_clock": (jobs.schedule_wall_clock, WS.SCHEDULE_WALL_CLOCK_SQL),
    "race_time_reconstruction": (jobs.race_time_reconstruction, WS.RACE_TIME_RECONSTRUCTION_SQL),
    "driver_name_match": (jobs.driver_name_match, WS.DRIVER_NAME_MATCH_SQL),
    "constructor_name_match": (jobs.constructor_name_match, WS.CONSTRUCTOR_NAME_MATCH_SQL),
    "race_only_fact": (jobs.race_only_fact, WS.RACE_ONLY_FACT_SQL),
    "unmatched_entries_quarantine": (jobs.unmatched_entries_quarantine, QS.UNMATCHED_ENTRIES_SQL),
    "results_typed_cast": (jobs.results_typed_cast, QS.RESULTS_TYPED_CAST_SQL),
    "results_cast_failures": (jobs.results_cast_failures, QS.RESULTS_CAST_FAILURES_SQL),
    "duplicate_delivery_audit": (jobs.duplicate_delivery_audit, QS.DUPLICATE_DELIVERY_AUDIT_SQL),
    "team_points_by_year": (jobs.team_points_by_year, RS.TEAM_POINTS_BY_YEAR_SQL),
    "team_kpi": (jobs.team_kpi, RS.TEAM_KPI_SQL),
    "team_kpi_all_seasons": (jobs.team_kpi_all_seasons, RS.TEAM_KPI_ALL_SEASONS_SQL),
    "driver_kpi": (jobs.driver_kpi, RS.DRIVER_KPI_SQL),
    "driver_kpi_all_seasons": (jobs.driver_kpi_all_seasons, RS.DRIVER_KPI_ALL_SEASONS_SQL),
    "points_per_month_of_year": (jobs.points_per_month_of_year, RS.POINTS_PER_MONTH_OF_YEAR_SQL),
    "points_per_country": (jobs.points_per_country, RS.POINTS_PER_COUNTRY_SQL),
    "monthly_best_finish": (jobs.monthly_best_finish, RS.MONTHLY_BEST_FINISH_SQL),
    "lap_speed_by_country": (jobs.lap_speed_by_country, RS.LAP_SPEED_BY_COUNTRY_SQL),
    "selector_members": (jobs.selector_members, RS.SELECTOR_MEMBERS_SQL),
    "measure_values_unpivot": (jobs.measure_values_unpivot, RS.MEASURE_VALUES_UNPIVOT_SQL),
    "dashboard_team_view": (jobs.dashboard_team_view, RS.DASHBOARD_TEAM_VIEW_SQL),
    "dashboard_driver_view": (jobs.dashboard_driver_view, RS.DASHBOARD_DRIVER_VIEW_SQL),
    "monthly_points_series": (jobs.monthly_points_series, TS.MONTHLY_POINTS_SERIES_SQL),
    "driver_monthly_points_series": (jobs.driver_monthly_points_series, TS.DRIVER_MONTHLY_POINTS_SERIES_SQL),
    "series_year_patch": (jobs.series_year_patch, TS.SERIES_YEAR_PATCH_SQL),
    "recent_series_window": (jobs.recent_series_window, TS.RECENT_SERIES_WINDOW_SQL),
    "seasonal_naive_forecast": (jobs.seasonal_naive_forecast, TS.SEASONAL_NAIVE_FORECAST_SQL),
    "drift_forecast": (jobs.drift_forecast, TS.DRIFT_FORECAST_SQL),
    "points_series_csv_export": (jobs.points_series_csv_export, TS.MONTHLY_POINTS_SERIES_SQL),
    "star_schema_load": (jobs.star_schema_load, WS.STAR_SCHEMA_LOAD_SQL),
    "team_name_history": (jobs.team_name_history, QS.TEAM_NAME_HISTORY_SQL),
    "weekend_coverage": (jobs.weekend_coverage, QS.WEEKEND_COVERAGE_SQL),
    "late_delivery_profile": (jobs.late_delivery_profile, QS.LATE_DELIVERY_PROFILE_SQL),
    "points_source_reconciliation": (jobs.points_source_reconciliation, QS.POINTS_SOURCE_RECONCILIATION_SQL),
    "teammate_comparison": (jobs.teammate_comparison, QS.TEAMMATE_COMPARISON_SQL),
    "forecast_backtest": (jobs.forecast_backtest, TS.FORECAST_BACKTEST_SQL),
    "complete_rows_points_series": (jobs.complete_rows_points_series, TS.COMPLETE_ROWS_POINTS_SERIES_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck_frame(folder, sql))


def test_distinct_drivers_estimate_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {r["TeamName"]: r["drivers_estimate"] for r in jobs.distinct_drivers_per_team_approx(spark, folder).collect()}
    exact = duck_frame(folder, RS.DISTINCT_DRIVERS_PER_TEAM_EXACT_SQL)
    assert len(got) == len(exact)
    for team, n in zip(exact["TeamName"], exact["drivers_estimate"]):
        key = None if team is None or team != team else team
        assert abs(got[key] - n) <= 0.05 * n
