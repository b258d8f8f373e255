"""Dense monthly points series for many keys at once, and fixed-order forecasts.

A series is a long table ``(key, YearMonth 'yyyy-MM', IndividualPoints)``. Every
key is processed in parallel: the calendar is generated per key with
``explode(sequence(...))`` (no cross join), and sums are joined to it on
(key, month). A key's series is at most one row per calendar month, so no group
grows with the number of facts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.warehouse import csv_scan, csv_sink
from paddock.functions.scalars import month_start, parse_year_month, year_month_text
from paddock.operators.aggregates import monthly_sum
from paddock.plans.warehouse import Star, star_flatten
from paddock.sources.feeds import inline_rows

SERIES_START = "2005-01"
SERIES_END = "2023-12"
DEFAULT_DROP_YEARS = (2007, 2021)

# Hand-supplied monthly points appended after the dropped years are removed,
# as (YearMonth, IndividualPoints), in calendar order.
DEFAULT_PATCH: tuple[tuple[str, float], ...] = (
    ("2005-03", 11), ("2005-04", 2), ("2005-05", 6), ("2005-06", 3), ("2005-07", 2), ("2005-08", 3),
    ("2005-09", 0), ("2005-10", 7), ("2006-03", 1), ("2006-04", 1), ("2006-05", 6), ("2006-06", 1),
    ("2006-07", 3), ("2006-08", 4), ("2006-09", 0), ("2006-10", 0), ("2007-03", 0), ("2007-04", 0),
    ("2007-05", 4), ("2007-06", 2), ("2007-07", 10), ("2007-08", 0), ("2007-09", 7), ("2007-10", 1),
    ("2021-03", 28), ("2021-04", 25), ("2021-05", 96), ("2021-06", 103), ("2021-07", 37), ("2021-08", 14.5),
    ("2021-09", 61), ("2021-10", 73), ("2021-11", 104), ("2021-12", 44), ("2022-03", 37.0), ("2022-04", 76.0),
    ("2022-05", 122.0), ("2022-06", 69.0), ("2022-07", 127.0), ("2022-08", 44.0), ("2022-09", 70.0),
    ("2022-10", 151.0), ("2022-11", 63.0), ("2023-03", 87), ("2023-04", 93), ("2023-05", 69), ("2023-06", 72),
    ("2023-07", 182), ("2023-08", 37), ("2023-09", 83), ("2023-10", 108), ("2023-11", 129),
)

VALUE = "IndividualPoints"


def _months(start: str, end: str):
    return F.sequence(F.lit(f"{start}-01").cast("date"), F.lit(f"{end}-01").cast("date"), F.expr("interval 1 month"))


def month_spine(spark: SparkSession, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Inclusive calendar of months as one ``month`` date column (first of month)."""
    return spark.range(1).select(F.explode(_months(start, end)).alias("month"))


def calendar_per_key(keys: DataFrame, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Every key with every month of the calendar: ``keys`` columns plus ``month``."""
    return keys.select(*keys.columns, F.explode(_months(start, end)).alias("month"))


def gap_fill(series: DataFrame, keys: DataFrame, key_cols: Sequence[str], start: str = SERIES_START,
             end: str = SERIES_END, value: str = VALUE, fill: float = 0.0) -> DataFrame:
    """Left-join the calendar of every key to ``series`` (which has a ``month`` column).

    A missing month gets ``fill``; months outside the calendar vanish; a month with
    several series rows keeps all of them.
    """
    cal = calendar_per_key(keys.select(*key_cols), start, end)
    s = series.select(*[F.col(k).alias(f"__s_{k}") for k in key_cols], F.col("month").alias("__s_month"), value)
    cond = F.col("month") == F.col("__s_month")
    for k in key_cols:
        cond = cond & (F.col(k) == F.col(f"__s_{k}"))
    joined = cal.join(s, cond, "left")
    return joined.select(*key_cols, "month", F.coalesce(F.col(value), F.lit(fill)).cast("double").alias(value))


def monthly_series(flat: DataFrame, key: str = "TeamName", start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Dense monthly points per non-NULL ``key``: exactly one row per key and month."""
    rows = flat.filter(F.col(key).isNotNull()).select(key, "ScheduledStart", VALUE)
    lo, hi = F.lit(f"{start}-01").cast("date"), F.lit(f"{end}-01").cast("date")
    sums = monthly_sum(rows, [key], "ScheduledStart", VALUE).filter(F.col("month").between(lo, hi))
    keys = rows.select(key).distinct()
    dense = gap_fill(sums, keys, [key], start, end)
    return dense.select(key, year_month_text("month").alias("YearMonth"), VALUE)


def monthly_points_series(star: Star, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Dense monthly team points over the flattened star."""
    return monthly_series(star_flatten(star), "TeamName", start, end)


def driver_monthly_points_series(star: Star, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Dense monthly points keyed by driver name."""
    return monthly_series(star_flatten(star), "DriverName", start, end)


def patch_series(series: DataFrame, patch: DataFrame, drop_years: Iterable[int]) -> DataFrame:
    """Remove whole years from a (month, value) series, then append the patch rows.

    Not an upsert: a patch month that is still present gives two rows.
    """
    kept = series.filter(~F.year("month").isin(list(drop_years)))
    return kept.unionByName(patch.select("month", VALUE))


def series_year_patch(
    star: Star,
    team: str,
    drop_years: Iterable[int] = DEFAULT_DROP_YEARS,
    patch: Sequence[tuple[str, float]] = DEFAULT_PATCH,
    start: str = SERIES_START,
    end: str = SERIES_END,
) -> DataFrame:
    """One team's monthly series with years removed, hand-supplied months appended, zero-filled."""
    flat = star_flatten(star).filter(F.col("TeamName") == F.lit(team))
    sums = monthly_sum(flat.select("ScheduledStart", VALUE), [], "ScheduledStart", VALUE)
    spark = star["fact_table"].sparkSession
    patch_df = inline_rows(spark, [(m, float(v)) for m, v in patch], f"YearMonth string, {VALUE} double").select(
        parse_year_month("YearMonth").alias("month"), VALUE
    )
    rows = patch_series(sums, patch_df, drop_years).withColumn("TeamName", F.lit(team))
    keys = inline_rows(spark, [(team,)], "TeamName string")
    dense = gap_fill(rows, keys, ["TeamName"], start, end)
    return dense.select("TeamName", year_month_text("month").alias("YearMonth"), VALUE)


def series_window(series: DataFrame, start: str = "2021-01", end: str = SERIES_END) -> DataFrame:
    """Inclusive time slice of a ``YearMonth`` series."""
    return series.filter(F.col("YearMonth").between(F.lit(start), F.lit(end)))


def override_forecast(forecast: DataFrame, steps: Iterable[int] = (1, 2), value: float = 0.0,
                      col: str = "forecast") -> DataFrame:
    """Set the forecast of the given steps to ``value`` (January and February); nothing else."""
    return forecast.withColumn(col, F.when(F.col("step").isin(list(steps)), F.lit(value)).otherwise(F.col(col)))


def _future(last: str, step):
    return F.date_format(F.add_months(F.lit(f"{last}-01").cast("date"), step), "yyyy-MM")


def seasonal_naive_forecast(series: DataFrame, key: str = "TeamName", end: str = SERIES_END,
                            period: int = 12, steps=(1, 2)) -> DataFrame:
    """Each of the next ``period`` months repeats the same month one period earlier."""
    last = parse_year_month(F.lit(end))
    hist = series.withColumn("__m", parse_year_month("YearMonth")).filter(
        (F.col("__m") > F.add_months(last, -period)) & (F.col("__m") <= last)
    )
    step = (F.months_between(F.col("__m"), F.add_months(last, -period)).cast("int"))
    fc = hist.select(
        key, F.date_format(F.add_months("__m", period), "yyyy-MM").alias("YearMonth"), step.alias("step"),
        F.col(VALUE).cast("double").alias("forecast"),
    )
    return override_forecast(fc, steps)


def drift_forecast(series: DataFrame, key: str = "TeamName", h: int = 12, end: str = SERIES_END,
                   steps=(1, 2)) -> DataFrame:
    """Random walk with drift: y_T + step * (y_T - y_1) / (T - 1), per key."""
    per_key = series.groupBy(key).agg(
        F.min_by(VALUE, "YearMonth").alias("__y1"),
        F.max_by(VALUE, "YearMonth").alias("__yT"),
        F.count(F.lit(1)).alias("__T"),
    )
    fc = per_key.select(key, "__y1", "__yT", "__T", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    slope = F.when(F.col("__T") > 1, (F.col("__yT") - F.col("__y1")) / (F.col("__T") - 1)).otherwise(F.lit(0.0))
    fc = fc.select(key, _future(end, F.col("step")).alias("YearMonth"), F.col("step").cast("int"),
                   (F.col("__yT") + F.col("step") * slope).cast("double").alias("forecast"))
    return override_forecast(fc, steps)


def fit_own_history(values: np.ndarray, max_order: int = 12) -> tuple[int, np.ndarray]:
    """The autoregression that explains a series best: its order p, and its constant and p weights.

    Every order is fitted by least squares over the same months; the lowest corrected AIC
    wins, then the lowest order. Orders without a unique solution are left out.
    """
    target = values[max_order:]
    n, scale = len(target), np.abs(values).max() or 1.0
    lags = [values[max_order - lag : len(values) - lag] for lag in range(1, max_order + 1)]
    best = (np.inf, 0, np.zeros(1))
    for p in range(max_order + 1):
        x = np.column_stack([np.ones(n), *[lag / scale for lag in lags[:p]]])
        weights, _, rank, _ = np.linalg.lstsq(x, target / scale, rcond=None)
        if rank <= p:
            continue
        rss, k = float(np.sum((target / scale - x @ weights) ** 2)), p + 2
        # What is left of an exact fit is rounding.
        score = n * np.log(rss / n) + 2 * k + 2 * k * (k + 1) / (n - k - 1) if rss > 1e-24 * n else -np.inf
        if score < best[0]:
            best = (score, p, np.concatenate([weights[:1] * scale, weights[1:]]))
    return best[1], best[2]


def fitted_forecast(series: DataFrame, key: str = "TeamName", h: int = 12, end: str = SERIES_END, steps=(1, 2)) -> DataFrame:
    """The next ``h`` months of each dense series by the autoregression fitted to it (see ``fit_own_history``).

    Returns key, YearMonth, step, model_order and forecast. Each group is one series: a row per month.
    """

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows.sort_values("YearMonth")[VALUE].to_numpy(float)
        order, weights = fit_own_history(values)
        known = list(values)
        for _ in range(h):
            known.append(weights[0] + sum(w * known[-lag] for lag, w in enumerate(weights[1:], 1)))
        return pd.DataFrame({key: rows[key].iloc[0], "step": range(1, h + 1), "model_order": order, "forecast": known[-h:]})

    found = series.groupBy(key).applyInPandas(forecast, f"`{key}` string, step int, model_order int, forecast double")
    return override_forecast(found.select(key, _future(end, F.col("step")).alias("YearMonth"), "step", "model_order", "forecast"), steps)


def actual_vs_forecast(actual: DataFrame, forecast: DataFrame, key: str = "TeamName") -> DataFrame:
    """History and prediction as one labelled table: (key, YearMonth, series, value)."""
    a = actual.select(key, "YearMonth", F.lit("actual").alias("series"), F.col(VALUE).cast("double").alias("value"))
    f = forecast.select(key, "YearMonth", F.lit("forecast").alias("series"), F.col("forecast").alias("value"))
    return a.unionByName(f)


def write_series_csv(series: DataFrame, path: str, key: str = "TeamName") -> None:
    """Headed CSV of a series, keys then months ascending, no index column."""
    csv_sink(series, path, order_by=[key, "YearMonth"])


def read_series_csv(spark: SparkSession, path: str, key: str = "TeamName") -> DataFrame:
    """Read back a series written by ``write_series_csv``."""
    return csv_scan(spark, path, f"{key} string, YearMonth string, {VALUE} double")


def actual_and_forecast(series: DataFrame, key: str = "TeamName", start: str = "2021-01", end: str = SERIES_END) -> DataFrame:
    """The last 36 actual months followed by the 12 months of the seasonal-naive forecast."""
    return actual_vs_forecast(series_window(series, start, end), seasonal_naive_forecast(series), key)


def forecast_backtest(series: DataFrame, key: str = "TeamName", start: str = SERIES_START, end: str = SERIES_END,
                      steps=(1, 2)) -> DataFrame:
    """Yearly errors of both fixed-order forecasts, each year forecast from earlier months only.

    ``series`` is dense from ``start`` (a January) to ``end`` (a December). Returns one row
    per key, model and year after the first: mean absolute, root mean squared and mean error.
    """
    first, last = int(start[:4]), int(end[:4])
    points = F.sort_array(F.collect_list(F.struct("YearMonth", F.col(VALUE).alias("v"))))
    months = series.groupBy(key).agg(points["v"].alias("v"))  # one number per calendar month
    months = months.select(key, "v", F.explode(F.sequence(F.lit(1), F.lit(last - first))).alias("years"))
    months = months.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("step"))

    def value(index):
        return F.get("v", index)

    known = F.col("years") * 12
    newest = value(known - 1)
    models = F.array(
        F.struct(F.lit("seasonal_naive").alias("model"), value(known - 13 + F.col("step")).alias("forecast")),
        F.struct(F.lit("drift").alias("model"),
                 (newest + F.col("step") * (newest - value(F.lit(0))) / (known - 1)).alias("forecast")),
    )
    forecasts = months.select(key, (F.col("years") + first).alias("Year"), "step",
                              value(known - 1 + F.col("step")).alias("actual"), F.inline(models))
    error = F.col("forecast") - F.col("actual")
    return override_forecast(forecasts, steps).groupBy(key, "model", "Year").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")
    )


def complete_rows_points_series(star: Star, start: str = SERIES_START, end: str = SERIES_END) -> DataFrame:
    """Dense monthly team points over rows without any null, and the points lost by leaving out the rest."""
    flat = star_flatten(star).filter(F.col("TeamName").isNotNull())
    complete = reduce(and_, (F.col(c).isNotNull() for c in flat.columns))
    month = month_start("ScheduledStart")
    sums = flat.groupBy("TeamName", month.alias("month")).agg(
        F.sum(VALUE).alias("every"), F.sum(F.when(complete, F.col(VALUE))).alias("complete")
    )
    # One entry per calendar month and team; rows without a month only keep their team listed.
    entry = F.when(F.col("month").isNotNull(), F.struct("month", F.struct("every", "complete")))
    teams = sums.groupBy("TeamName").agg(F.map_from_entries(F.collect_list(entry)).alias("sums"))
    rows = teams.select("TeamName", "sums", F.explode(_months(start, end)).alias("month"))
    found = F.try_element_at("sums", F.col("month"))
    every, kept = (F.coalesce(found[c], F.lit(0.0)) for c in ("every", "complete"))
    return rows.select("TeamName", year_month_text("month").alias("YearMonth"), kept.alias(VALUE),
                       (every - kept).alias("lost_points"))
