"""Explaining finishing position: correlation, one-hot design, Lasso, VIF and OLS.

Spark makes every pass over the rows; only feature-by-feature matrices (and
vectors of per-feature sums) reach the driver, where NumPy does k x k algebra.

The one-hot design can be wider than it is tall (lap and race times are text and
nearly unique), so it is never materialised as dense rows. Instead a *long*
design holds one ``(rid, pos, value)`` row per non-zero cell. From it:

* ``X'v`` for every column is one ``groupBy(pos)`` aggregate (partial, so a
  column with many ones is combined on the map side);
* the Gram matrix of a chosen set of columns is a self-join of the long rows of
  that set on ``rid`` (at most 31 x 31 products per row);
* the Lasso is solved exactly on a working set: it starts from the columns that
  violate the optimality conditions at zero, coordinate descent runs on their
  Gram, and a distributed KKT check over *all* columns adds any violator, until
  none is left -- so the driver never holds a Gram wider than the working set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import distributions as D
from paddock.operators.cleaning import complete_cases
from paddock.operators.ranking import number_rows
from paddock.plans.warehouse import STAR_COLUMNS, Star, star_flatten
from paddock.session import checkpoint_root
from paddock.sources.feeds import inline_rows

LABEL = "FinalPosition"
NUMERIC_FEATURES = (
    "FastestLapSpeed", "TotalLaps", "GridPosition", "PitstopCount", "AirTemp", "TrackTemp", "Humidity",
    "Length", "CurvesLeft", "CurvesRight", "Laps",
)
EXCLUDED = (
    "FinalPosition", "RacePerformanceId", "RaceId", "DriverId", "TeamId", "VenueId", "SeasonId",
    "ScheduledStart", "ScheduledEnd", "StartDate", "EndDate", "IndividualPoints",
)
TEXT_FEATURES = tuple(c for c in STAR_COLUMNS if c not in EXCLUDED and c not in NUMERIC_FEATURES)
CORRELATION_COLUMNS = ("Humidity", "PitstopCount", "TrackTemp")
# Columns ordering the rows for the Durbin-Watson statistic (then label and features).
DW_ORDER = ("RaceId", "DriverId")


@dataclass(frozen=True)
class Feature:
    """One design column: a numeric star column or a ``source == level`` dummy."""

    name: str
    source: str
    level: str | None
    pos: int  # 1-based design position

    def expr(self):
        if self.level is None:
            return F.col(self.source).cast("double")
        return F.when(F.col(self.source) == F.lit(self.level), F.lit(1.0)).otherwise(F.lit(0.0))


@dataclass
class Design:
    rows: DataFrame  # rid, label and the star columns, complete cases, checkpointed
    long: DataFrame  # rid, pos, value: non-zero design cells, checkpointed
    columns: DataFrame  # feature, source, level, ones, position
    n: int
    y_sum: float
    y_sq: float


# ------------------------------------------------------------------ correlation


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair over pairwise-complete rows, as ``(a, b, r)``.

    ``regr_sxx``/``regr_syy``/``regr_sxy`` skip a row when either value is NULL,
    which is exactly pairwise completeness. NULL when fewer than two rows or a
    constant column; the diagonal is 1 otherwise.
    """
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs += [
                F.regr_sxy(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"sxy_{a}_{b}"),
                F.regr_sxx(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"sxx_{a}_{b}"),
                F.regr_syy(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"syy_{a}_{b}"),
                F.regr_count(F.col(b).cast("double"), F.col(a).cast("double")).alias(f"n_{a}_{b}"),
            ]
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            x, y = (a, b) if i <= j else (b, a)
            sxx, syy, sxy, n = (F.col(f"sxx_{x}_{y}"), F.col(f"syy_{x}_{y}"), F.col(f"sxy_{x}_{y}"),
                                F.col(f"n_{x}_{y}"))
            ok = (n >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy)))
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.when(ok, r).alias("r")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.a", "p.b", F.col("p.r").cast("double").alias("r"))


def weather_pitstop_correlation(star: Star) -> DataFrame:
    return correlation_matrix(star_flatten(star), CORRELATION_COLUMNS)


# ---------------------------------------------------------------------- design


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def complete_rows(star: Star) -> DataFrame:
    """Complete cases of the flattened star (no NULL in any of the 43 columns)."""
    return complete_cases(star_flatten(star))


def _text_cells(rows: DataFrame, text: Sequence[str], *keys: str) -> DataFrame:
    """One row per text cell: ``keys``, src (number of its column), level (its text)."""
    cells = F.array(*[F.struct(F.lit(i).alias("src"), F.col(c).cast("string").alias("level")) for i, c in enumerate(text)])
    return rows.select(*keys, F.inline(cells))


def _design_columns(rows: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """One row per design column: feature, source, level, ones, position, src.

    Each text column's levels, sorted by code point, lose their first; every other
    level ``v`` becomes a 0/1 column ``column_v``. Positions: numeric columns first,
    then dummies by source column order and level order.
    """
    spark = rows.sparkSession
    counts = _text_cells(rows, text).groupBy("src", "level").agg(F.count(F.lit(1)).alias("ones"))
    counts = _checkpoint(counts)
    firsts = counts.groupBy("src").agg(F.min("level").alias("__first"))
    kept = counts.join(F.broadcast(firsts), "src").filter(F.col("level") != F.col("__first")).drop("__first")
    names = inline_rows(spark, list(enumerate(text)), "src int, source string")
    dummies = number_rows(kept, ["src", "level"]).join(F.broadcast(names), "src").select(
        F.concat(F.col("source"), F.lit("_"), F.col("level")).alias("feature"), "source", "level",
        "ones", (F.col("number") + len(numeric)).cast("int").alias("position"), "src",
    )
    numeric_cols = inline_rows(
        spark, [(c, c, None, None, i + 1, -1) for i, c in enumerate(numeric)],
        "feature string, source string, level string, ones long, position int, src int",
    )
    return numeric_cols.unionByName(dummies)


def build_design(star: Star, label: str = LABEL, numeric: Sequence[str] = NUMERIC_FEATURES,
                 text: Sequence[str] = TEXT_FEATURES) -> Design:
    """Complete cases, numeric columns passed through, text columns one-hot encoded (see ``_design_columns``)."""
    rows = _checkpoint(complete_rows(star).withColumn("rid", F.monotonically_increasing_id()))
    columns = _checkpoint(_design_columns(rows, numeric, text))
    dummies = columns.filter("src >= 0").select("src", "level", F.col("position").alias("pos"))
    dummy_cells = _text_cells(rows, text, "rid").join(dummies, ["src", "level"]).select("rid", "pos", F.lit(1.0).alias("value"))
    numeric_cells = rows.select(
        "rid",
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.col(c).cast("double").alias("value"))
                           for i, c in enumerate(numeric)])),
    ).filter(F.col("value") != 0)
    long = _checkpoint(numeric_cells.unionByName(dummy_cells))
    tot = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s"),
                   F.sum(F.col(label).cast("double") ** 2).alias("q")).first()
    return Design(rows, long, columns.drop("src"), int(tot["n"]), float(tot["s"] or 0.0), float(tot["q"] or 0.0))


def design_matrix_encoding(star: Star) -> DataFrame:
    """One row per design column: feature, source, level, ones, position."""
    return _design_columns(complete_rows(star), NUMERIC_FEATURES, TEXT_FEATURES).drop("src")


def _features_at(design: Design, positions: Sequence[int]) -> list[Feature]:
    """The design columns at the given positions, in their order."""
    found = design.columns.filter(F.col("position").isin(list(positions))).collect()
    by_position = {int(r["position"]): Feature(r["feature"], r["source"], r["level"], int(r["position"])) for r in found}
    return [by_position[p] for p in positions]


def _features(design: Design, names: Sequence[str] | None = None) -> list[Feature]:
    q = design.columns
    if names is not None:
        q = q.filter(F.col("feature").isin(list(names)))
    feats = [Feature(r["feature"], r["source"], r["level"], int(r["position"])) for r in q.collect()]
    if names is not None:
        order = {n: i for i, n in enumerate(names)}
        feats.sort(key=lambda f: order[f.name])
    return feats


# ---------------------------------------------------------------- distributed sums


def _moments(design: Design, feats: Sequence[Feature], label: str = LABEL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Uncentred Gram matrix, column sums and products with the label of the given columns.

    All are sums over the rows in one pass (one more per 500 sums).
    """
    k, y = len(feats), F.col(label).cast("double")
    x = [F.coalesce(f.expr(), F.lit(0.0)) for f in feats]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [*(x[i] * x[j] for i, j in pairs), *x, *(v * y for v in x)]
    found: list[float] = []
    for at in range(0, len(sums), 500):
        row = design.rows.agg(*[F.sum(e).alias(f"s{i}") for i, e in enumerate(sums[at : at + 500])]).first()
        found += [float(v or 0.0) for v in row]
    g = np.zeros((k, k))
    for (i, j), v in zip(pairs, found):
        g[i, j] = g[j, i] = v
    return g, np.array(found[len(pairs) : len(pairs) + k]), np.array(found[len(pairs) + k :])


def _fitted(design: Design, feats: Sequence[Feature], beta: Sequence[float], intercept: float, label: str = LABEL) -> DataFrame:
    """``(rid, y, e)``: label and residual ``y - intercept - x.b`` of every row."""
    y = F.col(label).cast("double")
    fit = sum((f.expr() * F.lit(float(b)) for f, b in zip(feats, beta)), F.lit(float(intercept)))
    return design.rows.select("rid", y.alias("y"), (y - fit).alias("e"))


# ----------------------------------------------------------------------- lasso


def _lasso_cd(gc: np.ndarray, qc: np.ndarray, lam: float, b0: np.ndarray | None = None,
              tol: float = 1e-12, max_sweeps: int = 20000) -> np.ndarray:
    """Coordinate descent on (1/2) b'Gb - q'b + lam |b|_1 (covariance updates)."""
    k = len(qc)
    b = np.zeros(k) if b0 is None else b0.copy()
    diag = np.diag(gc).copy()
    grad = gc @ b
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            rho = qc[j] - (grad[j] - diag[j] * b[j])
            new = math.copysign(max(abs(rho) - lam, 0.0), rho) / diag[j]
            d = new - b[j]
            if d != 0.0:
                grad += gc[:, j] * d
                b[j] = new
                delta = max(delta, abs(d) * math.sqrt(diag[j]))
        if delta < tol:
            return b
    raise RuntimeError(f"coordinate descent did not converge in {max_sweeps} sweeps")


def lasso_fit(design: Design, alpha: float = 0.3, label: str = LABEL) -> tuple[dict[int, float], float]:
    """Exact Lasso: minimise (1/(2n)) |y - c - Xb|^2 + alpha |b|_1 on raw columns.

    Returns ({position: coefficient} of the non-zero coefficients, intercept).
    """
    if not design.n:
        return {}, 0.0
    n, ybar = design.n, design.y_sum / design.n

    def violators(e: DataFrame, known: Sequence[int]) -> list[int]:
        # Only the columns that break the optimality conditions reach the driver.
        sums = design.long.join(e, "rid").groupBy("pos").agg(F.sum(F.col("value") * F.col("e")).alias("s"))
        broken = sums.filter((F.abs("s") > n * alpha * (1 + 1e-9)) & ~F.col("pos").isin(list(known)))
        return [int(r["pos"]) for r in broken.select("pos").collect()]

    # Working set: the columns that violate the conditions at b = 0. After each fit every
    # other column is checked against the residual and joins when it violates them, so the
    # solution is exact while the Gram matrix only spans the working set.
    centred = design.rows.select("rid", (F.col(label).cast("double") - F.lit(ybar)).alias("e"))
    active = sorted(violators(centred, []))
    coef: dict[int, float] = {}
    intercept = ybar
    for _ in range(100):
        if not active:
            return coef, intercept
        feats = _features_at(design, active)
        g, s, xy = _moments(design, feats, label)
        b0 = np.array([coef.get(p, 0.0) for p in active])
        b = _lasso_cd((g - np.outer(s, s) / n) / n, (xy - s * ybar) / n, alpha, b0)
        coef = {p: float(v) for p, v in zip(active, b) if v != 0.0}
        intercept = ybar - float(s @ b) / n
        more = violators(_fitted(design, feats, b, intercept, label).select("rid", "e"), active)
        if not more:
            return coef, intercept
        active = sorted({*active, *more})
    raise RuntimeError("Lasso active set did not settle")


def lasso_select(design: Design, alpha: float = 0.3) -> DataFrame:
    """Design columns with a non-zero Lasso coefficient: (feature, coefficient)."""
    coef, _ = lasso_fit(design, alpha)
    spark = design.rows.sparkSession
    w = spark.createDataFrame([(int(p), float(b)) for p, b in coef.items()], "position int, coefficient double")
    return design.columns.join(w, "position").select("feature", "coefficient")


def lasso_feature_selection(star: Star, alpha: float = 0.3) -> DataFrame:
    return lasso_select(build_design(star), alpha)


# ------------------------------------------------------------------ VIF and OLS


def numeric_design(star: Star, features: Sequence[str] = NUMERIC_FEATURES, label: str = LABEL) -> Design:
    """A design of numeric columns only: no encoding pass, no long form."""
    rows = _checkpoint(complete_rows(star).withColumn("rid", F.monotonically_increasing_id()))
    spark = rows.sparkSession
    cols = spark.createDataFrame([(c, c, None, None, i + 1) for i, c in enumerate(features)],
                                 "feature string, source string, level string, ones long, position int")
    tot = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("s"),
                   F.sum(F.col(label).cast("double") ** 2).alias("q")).first()
    return Design(rows, None, cols, int(tot["n"]), float(tot["s"] or 0.0), float(tot["q"] or 0.0))


def _vif_from_gram(g: np.ndarray) -> list[float | None]:
    k = g.shape[0]
    out: list[float | None] = []
    for j in range(k):
        others = [i for i in range(k) if i != j]
        gjj = g[j, j]
        if gjj <= 0:
            out.append(None)
            continue
        if others:
            go = g[np.ix_(others, others)]
            gv = g[others, j]
            rss = gjj - gv @ np.linalg.pinv(go, rcond=1e-12, hermitian=True) @ gv
        else:
            rss = gjj
        out.append(None if rss <= 1e-10 * gjj else float(gjj / rss))
    return out


def vif_table(design: Design, feats: Sequence[Feature]) -> list[tuple[str, float | None]]:
    """Uncentred VIF of each feature among the given ones (no constant)."""
    g, _, _ = _moments(design, feats)
    return list(zip([f.name for f in feats], _vif_from_gram(g)))


def vif_scores(star: Star, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    design = numeric_design(star, features)
    rows = vif_table(design, _features(design))
    return design.rows.sparkSession.createDataFrame(rows, "feature string, vif double")


def vif_prune_table(rows: Sequence[tuple[str, float | None]], threshold: float = 7.0) -> list[tuple[str, float | None, bool]]:
    """Judge every feature on the same scores: kept when VIF <= threshold."""
    return [(f, v, v is not None and not math.isnan(v) and v <= threshold) for f, v in rows]


def vif_prune(star: Star, features: Sequence[str] = NUMERIC_FEATURES, threshold: float = 7.0) -> DataFrame:
    design = numeric_design(star, features)
    rows = vif_prune_table(vif_table(design, _features(design)), threshold)
    return design.rows.sparkSession.createDataFrame(rows, "feature string, vif double, kept boolean")


@dataclass
class OlsFit:
    terms: list[str]
    beta: np.ndarray
    cov_unscaled: np.ndarray
    rank: int
    n: int
    rss: float
    tss: float
    resid: DataFrame  # rid, y, e
    eig: np.ndarray


def ols_fit(design: Design, feats: Sequence[Feature], label: str = LABEL) -> OlsFit:
    """Least squares with an intercept (last term); minimum-norm when rank deficient."""
    k = len(feats)
    g, s, xy = _moments(design, feats, label)
    full = np.zeros((k + 1, k + 1))
    full[:k, :k], full[:k, k], full[k, :k], full[k, k] = g, s, s, design.n
    rhs = np.append(xy, design.y_sum)
    eig = np.linalg.eigvalsh(full)
    tol = eig.max() * (k + 1) * np.finfo(float).eps
    rank = int((eig > tol).sum())
    inv = np.linalg.pinv(full, rcond=1e-12, hermitian=True)
    beta = inv @ rhs
    resid = _fitted(design, feats, beta[:k], float(beta[k]), label)
    rss = float(resid.agg(F.sum(F.col("e") ** 2)).first()[0] or 0.0)
    tss = design.y_sq - design.y_sum ** 2 / design.n
    return OlsFit([f.name for f in feats] + ["const"], beta, inv, rank, design.n, rss, tss, resid, eig)


def coefficient_rows(fit: OlsFit) -> list[tuple]:
    df_resid = fit.n - fit.rank
    s2 = fit.rss / df_resid if df_resid > 0 else float("nan")
    q = D.t_ppf(0.975, df_resid) if df_resid > 0 else float("nan")
    out = []
    for i, term in enumerate(fit.terms):
        est = float(fit.beta[i])
        var = s2 * float(fit.cov_unscaled[i, i])
        se = math.sqrt(var) if var >= 0 else float("nan")
        t = est / se if se > 0 else float("nan")
        p = D.t_two_sided_p(t, df_resid) if not math.isnan(t) else float("nan")
        out.append((term, est, se, t, p, est - q * se, est + q * se))
    return out


_COEF_SCHEMA = ("term string, estimate double, std_error double, t_value double, p_value double, "
                "ci_low double, ci_high double")


def ols_coefficients(star: Star, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    design = numeric_design(star, features)
    fit = ols_fit(design, _features(design))
    return design.rows.sparkSession.createDataFrame(_nan_to_null(coefficient_rows(fit)), _COEF_SCHEMA)


def _nan_to_null(rows):
    return [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows]


def durbin_watson(resid: DataFrame, order: Sequence[str], partitions: int = 64) -> float:
    """Durbin-Watson over a total order, without a single-partition window.

    Rows are range-partitioned and sorted on ``order``; each partition sums its
    squared successive differences and reports its first and last residual, and
    the few partition boundaries are stitched on the driver.
    """
    ordered = resid.repartitionByRange(partitions, *order).sortWithinPartitions(*order)

    def per_partition(batches):
        import pandas as pd

        prev = None
        first = None
        ssd = 0.0
        count = 0
        for b in batches:
            e = b["e"].to_numpy(dtype=float)
            if len(e) == 0:
                continue
            if first is None:
                first = float(e[0])
            if prev is not None:
                ssd += (e[0] - prev) ** 2
            ssd += float(np.sum(np.diff(e) ** 2))
            prev = float(e[-1])
            count += len(e)
        if count:
            yield pd.DataFrame({"first": [first], "last": [prev], "ssd": [ssd], "n": [count]})

    parts = ordered.select("e").withColumn("pid", F.spark_partition_id()).mapInPandas(
        lambda it: per_partition(it), "first double, last double, ssd double, n long"
    )
    # mapInPandas keeps partitions; attach the partition id to order the boundaries.
    parts = parts.withColumn("pid", F.spark_partition_id()).collect()
    parts.sort(key=lambda r: r["pid"])
    ssd = sum(r["ssd"] for r in parts)
    for a, b in zip(parts, parts[1:]):
        ssd += (b["first"] - a["last"]) ** 2
    sse = float(resid.agg(F.sum(F.col("e") ** 2)).first()[0] or 0.0)
    return ssd / sse if sse > 0 else float("nan")


def ols_diagnostics_row(design: Design, fit: OlsFit, order: Sequence[str]) -> tuple:
    n, p = fit.n, fit.rank
    k = p - 1
    df_resid = n - p
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    if k > 0 and df_resid > 0 and r2 < 1:
        f = (r2 / k) / ((1.0 - r2) / df_resid)
        f_p = D.f_sf(f, k, df_resid)
    else:
        f, f_p = float("nan"), float("nan")
    llf = -n / 2.0 * (math.log(2 * math.pi * fit.rss / n) + 1.0) if fit.rss > 0 else float("nan")
    aic, bic = 2 * p - 2 * llf, p * math.log(n) - 2 * llf
    m = fit.resid.agg(*[F.avg(F.col("e") ** i).alias(f"m{i}") for i in (1, 2, 3, 4)]).first()
    mu, r2m, r3m, r4m = m["m1"], m["m2"], m["m3"], m["m4"]
    c2 = r2m - mu ** 2
    c3 = r3m - 3 * mu * r2m + 2 * mu ** 3
    c4 = r4m - 4 * mu * r3m + 6 * mu ** 2 * r2m - 3 * mu ** 4
    skew = c3 / c2 ** 1.5 if c2 > 0 else float("nan")
    kurt = c4 / c2 ** 2 if c2 > 0 else float("nan")
    try:
        omni = D.skew_z(skew, n) ** 2 + D.kurtosis_z(kurt, n) ** 2
    except (ValueError, ZeroDivisionError):
        omni = float("nan")
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    with_keys = fit.resid.join(design.rows.drop(LABEL), "rid")
    dw = durbin_watson(with_keys, list(order))
    eig = fit.eig[fit.eig > 0]
    cond = math.sqrt(eig.max() / eig.min()) if len(eig) else float("nan")
    return (n, k, df_resid, r2, adj, f, f_p, llf, aic, bic, skew, kurt, omni, D.chi2_2_sf(omni), jb,
            D.chi2_2_sf(jb), dw, cond)


_DIAG_SCHEMA = (
    "n long, df_model long, df_resid long, r_squared double, adj_r_squared double, f_statistic double, "
    "f_p_value double, log_likelihood double, aic double, bic double, skew double, kurtosis double, "
    "omnibus double, omnibus_p double, jarque_bera double, jb_p double, durbin_watson double, "
    "condition_number double"
)


def ols_diagnostics(star: Star, features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    design = numeric_design(star, features)
    fit = ols_fit(design, _features(design))
    order = list(DW_ORDER) + ["y"] + list(features)
    row = ols_diagnostics_row(design, fit, order)
    return design.rows.sparkSession.createDataFrame(_nan_to_null([row]), _DIAG_SCHEMA)


def single_factor_fits(star: Star, factors: Sequence[str] = ("GridPosition", "PitstopCount"),
                       label: str = LABEL) -> DataFrame:
    """One-regressor least squares per factor, with the fitted value of every distinct x."""
    rows = complete_rows(star)
    out = None
    for factor in factors:
        x, y = F.col(factor).cast("double"), F.col(label).cast("double")
        fit = rows.agg(
            F.regr_slope(y, x).alias("b"), F.regr_intercept(y, x).alias("a"),
            F.var_pop(x).alias("vx"), F.avg(y).alias("ybar"),
        ).first()
        constant = fit["vx"] is None or fit["vx"] <= 0
        slope = None if constant else float(fit["b"])
        intercept = None if fit["ybar"] is None else float(fit["ybar"] if constant else fit["a"])
        per_x = rows.groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("rows"))
        one = per_x.select(
            F.lit(factor).alias("factor"), "x", F.col("rows").cast("long"),
            (F.lit(intercept).cast("double") + F.lit(slope or 0.0) * F.col("x")).alias("fitted"),
            F.lit(intercept).cast("double").alias("intercept"), F.lit(slope).cast("double").alias("slope"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def factor_analysis(star: Star, alpha: float = 0.3, threshold: float = 7.0) -> DataFrame:
    """Complete cases, encoding, Lasso selection, one-pass VIF pruning, final OLS table."""
    design = build_design(star)
    coef, _ = lasso_fit(design, alpha)
    spark = design.rows.sparkSession
    selected = _features_at(design, sorted(coef))
    keep = vif_prune_table(vif_table(design, selected), threshold)
    remaining = [f for f, (_, _, k) in zip(selected, keep) if k]
    fit = ols_fit(design, remaining)
    return spark.createDataFrame(_nan_to_null(coefficient_rows(fit)), _COEF_SCHEMA)

