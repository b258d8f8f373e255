"""Statistics: closed forms against SQL, fits against NumPy on the collected rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same_rows, duck_frame
from paddock.plans import stats as S
from paddock.plans import stats_sql as SS
from paddock.plans.warehouse import build_star
from paddock.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def star(spark, folder):
    return build_star(read_feeds(spark, folder))


@pytest.fixture(scope="module")
def complete(star):
    return S.complete_rows(star).toPandas()


def test_correlation_matches_sql(star, folder):
    assert_same_rows(S.weather_pitstop_correlation(star), duck_frame(folder, SS.WEATHER_PITSTOP_CORRELATION_SQL))


def test_correlation_pairwise_complete(spark):
    # Made-up values: one NULL must only drop that row from the pairs that use it.
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, None), (3.0, 6.0, 1.0), (None, 8.0, 2.0)],
                               "Humidity double, PitstopCount double, TrackTemp double")
    got = {(r["a"], r["b"]): r["r"] for r in S.correlation_matrix(df).collect()}
    assert got[("Humidity", "PitstopCount")] == pytest.approx(1.0)
    assert got[("PitstopCount", "Humidity")] == pytest.approx(1.0)
    assert got[("Humidity", "Humidity")] == 1.0
    const = spark.createDataFrame([(1.0, 3.0, 1.0), (2.0, 3.0, 2.0)], "Humidity double, PitstopCount double, TrackTemp double")
    got = {(r["a"], r["b"]): r["r"] for r in S.correlation_matrix(const).collect()}
    assert got[("Humidity", "PitstopCount")] is None and got[("PitstopCount", "PitstopCount")] is None


def test_design_encoding_matches_sql(star, folder):
    assert_same_rows(S.design_matrix_encoding(star), duck_frame(folder, SS.DESIGN_MATRIX_ENCODING_SQL))


def test_single_factor_fits_match_sql(star, folder):
    assert_same_rows(S.single_factor_fits(star), duck_frame(folder, SS.SINGLE_FACTOR_FITS_SQL), rel=1e-7)


def _numeric(complete):
    x = complete[list(S.NUMERIC_FEATURES)].astype(float).to_numpy()
    y = complete[S.LABEL].astype(float).to_numpy()
    return x, y


def test_vif_matches_numpy(star, complete):
    x, _ = _numeric(complete)
    got = {r["feature"]: r["vif"] for r in S.vif_scores(star).collect()}
    for j, name in enumerate(S.NUMERIC_FEATURES):
        others = np.delete(x, j, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, j], rcond=None)
        rss = float(((x[:, j] - others @ beta) ** 2).sum())
        want = float((x[:, j] ** 2).sum()) / rss
        assert got[name] == pytest.approx(want, rel=1e-6)


def test_vif_prune_one_pass(star):
    rows = S.vif_prune(star).collect()
    for r in rows:
        assert r["kept"] == (r["vif"] is not None and r["vif"] <= 7)


def test_ols_matches_numpy(star, complete):
    x, y = _numeric(complete)
    xc = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(xc, y, rcond=None)
    resid = y - xc @ beta
    n, p = xc.shape
    s2 = float(resid @ resid) / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(xc.T @ xc)) * s2)
    got = {r["term"]: r for r in S.ols_coefficients(star).collect()}
    for i, term in enumerate(list(S.NUMERIC_FEATURES) + ["const"]):
        assert got[term]["estimate"] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term]["std_error"] == pytest.approx(se[i], rel=1e-6)
        assert got[term]["t_value"] == pytest.approx(beta[i] / se[i], rel=1e-6)
        assert 0 <= got[term]["p_value"] <= 1
    diag = S.ols_diagnostics(star).first()
    tss = float(((y - y.mean()) ** 2).sum())
    assert diag["n"] == n and diag["df_resid"] == n - p
    assert diag["r_squared"] == pytest.approx(1 - float(resid @ resid) / tss, rel=1e-9)
    m2 = float((resid ** 2).mean())
    assert diag["skew"] == pytest.approx(float((resid ** 3).mean()) / m2 ** 1.5, rel=1e-6, abs=1e-9)
    assert diag["kurtosis"] == pytest.approx(float((resid ** 4).mean()) / m2 ** 2, rel=1e-6)
    order = complete.assign(_e=resid).sort_values(["RaceId", "DriverId", S.LABEL] + list(S.NUMERIC_FEATURES))
    e = order["_e"].to_numpy()
    assert diag["durbin_watson"] == pytest.approx(float((np.diff(e) ** 2).sum() / (e @ e)), rel=1e-9)
    sv = np.linalg.svd(xc, compute_uv=False)
    assert diag["condition_number"] == pytest.approx(sv.max() / sv.min(), rel=1e-6)


def _dense_design(complete):
    parts = [complete[list(S.NUMERIC_FEATURES)].astype(float)]
    for c in S.TEXT_FEATURES:
        levels = sorted(complete[c].astype(str).unique())
        for v in levels[1:]:
            parts.append(pd.DataFrame({f"{c}_{v}": (complete[c].astype(str) == v).astype(float)}))
    return pd.concat(parts, axis=1)


def test_lasso_satisfies_optimality(star, complete):
    design = S.build_design(star)
    coef, intercept = S.lasso_fit(design, 0.3)
    x = _dense_design(complete)
    y = complete[S.LABEL].astype(float).to_numpy()
    names = {int(r["position"]): r["feature"] for r in design.columns.collect()}
    b = np.zeros(x.shape[1])
    col = {n: i for i, n in enumerate(x.columns)}
    for p, v in coef.items():
        b[col[names[p]]] = v
    r = y - intercept - x.to_numpy() @ b
    n = len(y)
    g = x.to_numpy().T @ r / n
    assert abs(r.mean()) < 1e-8
    for j in range(x.shape[1]):
        if b[j] == 0:
            assert abs(g[j]) <= 0.3 + 1e-7
        else:
            assert g[j] == pytest.approx(0.3 * math.copysign(1, b[j]), abs=1e-7)


def test_lasso_one_feature_soft_threshold(spark):
    # Made-up single-column design: the exact solution is the soft-thresholded slope.
    import types

    rng = np.random.default_rng(7)
    xs = rng.normal(size=400)
    ys = 2.0 * xs + rng.normal(size=400)
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(xs, ys))],
                                 "rid long, x double, FinalPosition double")
    long = rows.select("rid", S.F.lit(1).alias("pos"), S.F.col("x").alias("value"))
    cols = spark.createDataFrame([("x", "x", None, None, 1)], "feature string, source string, level string, ones long, position int")
    design = S.Design(rows, long, cols, 400, float(ys.sum()), float((ys ** 2).sum()))
    coef, _ = S.lasso_fit(design, 0.3)
    xc, yc = xs - xs.mean(), ys - ys.mean()
    want = math.copysign(max(abs(xc @ yc) / 400 - 0.3, 0), xc @ yc) / (xc @ xc / 400)
    assert coef[1] == pytest.approx(want, rel=1e-9)
    assert isinstance(types, object)
