"""Runnable jobs: each reads the raw feeds from a folder and returns one result.

Every function takes ``(spark, feeds_dir)``, where ``feeds_dir`` holds the ten
feeds as ``<name>.parquet``, and returns a lazy DataFrame (jobs that must write
something -- a sink, a quarantine table, a stream target -- write it under the
session's checkpoint folder and return what they wrote, read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import analysis, crosswalk, quality, reports, stats, timeseries, warehouse
from paddock.session import fresh_work_dir
from paddock.sources.feeds import read_feed, read_feeds, read_source_files
from paddock.sources.warehouse import load_tables, replace_table

# The team followed by the single-team series jobs unless another is given: the
# one team that races in every championship of the feeds.
DEFAULT_TEAM = "Aurelion Velocity"


def _star(spark: SparkSession, feeds_dir: str) -> warehouse.Star:
    return warehouse.build_star(read_feeds(spark, feeds_dir))


# ----------------------------------------------------------------- warehouse


def fact_table_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.fact_table(read_feeds(spark, feeds_dir))


def race_only_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.race_only_fact(read_feeds(spark, feeds_dir))


def driver_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.driver_dim(read_feed(spark, feeds_dir, "session_entries"))


def venue_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.venue_dim(read_feed(spark, feeds_dir, "race_venues"))


def team_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.team_dim(read_feed(spark, feeds_dir, "team_positions"))


def season_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.season_dim(read_feed(spark, feeds_dir, "seasons"))


def race_event_dim_build(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.race_event_dim(read_feed(spark, feeds_dir, "race_sessions"))


def star_flatten(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.star_flatten(_star(spark, feeds_dir))


def star_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return warehouse.star_view(_star(spark, feeds_dir))


def race_date_match(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("season_races", "races"))
    return warehouse.race_date_match(f["season_races"], f["races"])


# ------------------------------------------------------------------- quality


def duration_parse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.duration_parse(read_feed(spark, feeds_dir, "session_entries"))


def schedule_wall_clock(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.schedule_wall_clock(read_feed(spark, feeds_dir, "race_sessions"))


def race_time_reconstruction(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.race_time_reconstruction(read_feed(spark, feeds_dir, "results"))


def driver_name_match(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("session_entries", "drivers"))
    return quality.driver_name_match(f["session_entries"], f["drivers"])


def constructor_name_match(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("constructors", "team_positions"))
    return quality.constructor_name_match(f["constructors"], f["team_positions"])


def unmatched_entries_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the quarantine table of unmatched race entries and return it as written."""
    path = fresh_work_dir(spark, "quarantine") + "/unmatched_entries"
    quality.unmatched_entries(read_feeds(spark, feeds_dir)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def results_typed_cast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.results_typed_cast(read_feed(spark, feeds_dir, "results"))


def results_cast_keep_mode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.results_cast_keep(read_feed(spark, feeds_dir, "results"))


def results_cast_failures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.results_cast_failures(read_feed(spark, feeds_dir, "results"))


def duplicate_delivery_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.duplicate_delivery_audit(read_feed(spark, feeds_dir, "results"))


def team_name_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.team_name_history(read_feed(spark, feeds_dir, "team_positions"))


def weekend_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("season_races", "races"))
    return quality.weekend_coverage(f["season_races"], f["races"])


def feed_crosswalk(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return crosswalk.feed_crosswalk(read_feeds(spark, feeds_dir))


def championship_standings(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return crosswalk.championship_standings(read_feeds(spark, feeds_dir))


def late_delivery_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("results", "races"))
    return quality.late_delivery_profile(f["results"], f["races"])


def points_source_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    feeds = read_feeds(spark, feeds_dir)
    return quality.points_source_reconciliation(feeds, warehouse.build_star(feeds))


def teammate_comparison(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("session_entries", "race_sessions", "season_races"))
    return quality.teammate_comparison(f["session_entries"], f["race_sessions"], f["season_races"])


# ------------------------------------------------------------------- reports


def team_points_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.team_points_by_year(_star(spark, feeds_dir))


def team_kpi(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.team_kpi(_star(spark, feeds_dir))


def team_kpi_all_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.team_kpi_all_seasons(_star(spark, feeds_dir))


def driver_kpi(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.driver_kpi(_star(spark, feeds_dir))


def driver_kpi_all_seasons(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.driver_kpi_all_seasons(_star(spark, feeds_dir))


def points_per_month_of_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.points_per_month_of_year(_star(spark, feeds_dir))


def points_per_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.points_per_country(_star(spark, feeds_dir))


def monthly_best_finish(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.monthly_best_finish(_star(spark, feeds_dir))


def lap_speed_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.lap_speed_by_country(_star(spark, feeds_dir))


def selector_members(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("team_positions", "seasons"))
    star = {"team_dim": warehouse.team_dim(f["team_positions"]), "season_dim": warehouse.season_dim(f["seasons"])}
    return reports.selector_members(star)


def measure_values_unpivot(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.measure_values_unpivot(_star(spark, feeds_dir))


def dashboard_team_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.dashboard_team_view(_star(spark, feeds_dir))


def dashboard_driver_view(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.dashboard_driver_view(_star(spark, feeds_dir))


def distinct_drivers_per_team_approx(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.distinct_drivers_per_team_approx(_star(spark, feeds_dir))


# ---------------------------------------------------------------- time series


def monthly_points_series(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.monthly_points_series(_star(spark, feeds_dir))


def driver_monthly_points_series(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.driver_monthly_points_series(_star(spark, feeds_dir))


def series_year_patch(spark: SparkSession, feeds_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    return timeseries.series_year_patch(_star(spark, feeds_dir), team)


def recent_series_window(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.series_window(monthly_points_series(spark, feeds_dir))


def seasonal_naive_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.seasonal_naive_forecast(monthly_points_series(spark, feeds_dir))


def drift_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.drift_forecast(monthly_points_series(spark, feeds_dir))


def points_series_csv_export(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Write the team series as headed CSV and return the files read back."""
    path = fresh_work_dir(spark, "series-csv") + "/monthly_points"
    timeseries.write_series_csv(monthly_points_series(spark, feeds_dir), path)
    return timeseries.read_series_csv(spark, path)


def forecast_backtest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.forecast_backtest(monthly_points_series(spark, feeds_dir))


def complete_rows_points_series(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.complete_rows_points_series(_star(spark, feeds_dir))


# ---------------------------------------------------------------- statistics


def weather_pitstop_correlation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.weather_pitstop_correlation(_star(spark, feeds_dir))


def design_matrix_encoding(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.design_matrix_encoding(_star(spark, feeds_dir))


def lasso_feature_selection(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.lasso_feature_selection(_star(spark, feeds_dir))


def vif_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.vif_scores(_star(spark, feeds_dir))


def vif_prune(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.vif_prune(_star(spark, feeds_dir))


def ols_coefficients(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.ols_coefficients(_star(spark, feeds_dir))


def ols_diagnostics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.ols_diagnostics(_star(spark, feeds_dir))


def single_factor_fits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.single_factor_fits(_star(spark, feeds_dir))


def factor_analysis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.factor_analysis(_star(spark, feeds_dir))


# ------------------------------------------------------------------ results over time


def merged_race_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return crosswalk.merged_race_records(read_feeds(spark, feeds_dir))


def points_as_reported(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("results", "races", "constructors"))
    return analysis.points_as_reported(f["results"], f["races"], f["constructors"])


def session_race_agreement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = read_feeds(spark, feeds_dir, ("session_entries", "race_sessions", "season_races"))
    return analysis.session_race_agreement(f["session_entries"], f["race_sessions"], f["season_races"])


# ------------------------------------------------------------------ forecasts


def fitted_points_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.fitted_forecast(monthly_points_series(spark, feeds_dir))


def actual_vs_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.actual_and_forecast(monthly_points_series(spark, feeds_dir))


# ------------------------------------------------------------------ warehouse load


def load_star(spark: SparkSession, feeds_dir: str, warehouse_dir: str) -> DataFrame:
    """Build the six tables from the feeds and append them under ``warehouse_dir``."""
    return load_tables(spark, _star(spark, feeds_dir), warehouse_dir)


def star_schema_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The daily batch load into a warehouse folder of this run; rows loaded per table."""
    return load_star(spark, feeds_dir, fresh_work_dir(spark, "warehouse"))


def load_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse from the feeds' own files and return the report base read back.

    The four CSV feeds and six workbook feeds become the six tables ``fact_table``,
    ``driver_dim``, ``venue_dim``, ``team_dim``, ``season_dim`` and ``race_event_dim`` of the
    current database. Each load replaces their contents, so a rerun adds nothing.
    """
    star = warehouse.build_star(read_source_files(spark, source_dir))
    for name, table in star.items():
        replace_table(table, name)
    return warehouse.star_view({name: spark.table(name) for name in star})
