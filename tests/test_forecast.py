"""Forecast tables and overrides."""

import numpy as np

from paddock.plans import timeseries
from paddock.plans.timeseries import fit_own_history, fitted_forecast


def _series(spark):
    months = [f"{y}-{m:02d}" for y in range(2005, 2024) for m in range(1, 13)]
    rows = [(t, ym, float(i % 12 + k)) for k, t in enumerate(("A", "B")) for i, ym in enumerate(months)]
    return spark.createDataFrame(rows, f"TeamName string, YearMonth string, {timeseries.VALUE} double")


def test_actual_and_forecast(spark):
    rows = timeseries.actual_and_forecast(_series(spark)).collect()
    for team, k in (("A", 0), ("B", 1)):
        forecast = [r["value"] for r in sorted(rows, key=lambda r: r["YearMonth"]) if r["TeamName"] == team and r["series"] == "forecast"]
        assert forecast == [0.0, 0.0, *(float(m + k) for m in range(2, 12))]
        assert sum(r["TeamName"] == team and r["series"] == "actual" for r in rows) == 36


def test_override_sets_only_the_first_steps(spark):
    df = spark.createDataFrame([("A", "2024-01", 1, 5.0), ("A", "2024-02", 2, 6.0), ("A", "2024-03", 3, -1.0)],
                               "TeamName string, YearMonth string, step int, forecast double")
    assert [r["forecast"] for r in timeseries.override_forecast(df).orderBy("step").collect()] == [0.0, 0.0, -1.0]


def test_fitted_order_and_weights_match_normal_equations():
    rng = np.random.default_rng(3)
    for _ in range(5):
        y = np.zeros(228)
        for t in range(2, 228):
            y[t] = 20 + 0.6 * y[t - 1] - 0.3 * y[t - 2] + rng.normal(0, 5)
        scores = {}
        for p in range(13):
            x = np.array([[1.0, *[y[t - lag] for lag in range(1, p + 1)]] for t in range(12, 228)])
            b = np.linalg.solve(x.T @ x, x.T @ y[12:])
            rss, k = np.sum((y[12:] - x @ b) ** 2), p + 2
            scores[p] = (216 * np.log(rss / 216) + 2 * k + 2 * k * (k + 1) / (215 - k), p, b)
        order, weights = fit_own_history(y)
        assert order == min(scores.values(), key=lambda s: s[:2])[1]
        np.testing.assert_allclose(weights, scores[order][2], rtol=1e-6, atol=1e-8)


def test_fitted_forecast_repeats_exact_patterns(spark):
    months = [f"{2005 + i // 12}-{i % 12 + 1:02d}" for i in range(228)]
    year = [0, 0, 5, 9, 14, 3, 8, 1, 7, 30, 2, 0]
    rows = [(team, m, float(f * v)) for team, f, values in (("flat", 1, [7] * 228), ("yearly", 1, year * 19), ("double", 2, year * 19))
            for m, v in zip(months, values)]
    out = fitted_forecast(spark.createDataFrame(rows, "TeamName string, YearMonth string, IndividualPoints double")).collect()
    got = {t: [r for r in sorted(out, key=lambda r: r.step) if r.TeamName == t] for t in ("flat", "yearly", "double")}
    assert [r.YearMonth for r in got["flat"]] == [f"2024-{m:02d}" for m in range(1, 13)]
    assert {r.model_order for r in got["flat"]} == {0}
    np.testing.assert_allclose([r.forecast for r in got["flat"]], [0, 0, *[7] * 10])
    np.testing.assert_allclose([r.forecast for r in got["yearly"]], year, atol=1e-6)
    np.testing.assert_allclose([r.forecast for r in got["double"]], [2 * v for v in year], atol=1e-6)
