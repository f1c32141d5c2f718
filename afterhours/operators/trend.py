"""Ordinary least squares with categorical and numeric terms, fitted from grouped statistics.

A design with categorical factors is fully described by per-cell statistics,
where a cell is one combination of factor levels: the row count, the means of
the numeric terms and the response, and their centred co-moments.  One
grouped Spark aggregation computes those (``avg``, ``covar_pop`` and
``var_pop`` use numerically stable updates and combine partial results across
tasks), so the whole table is read once and only one small row per cell
reaches the driver.  The cross-product matrix is assembled from the cells in a
centred basis, solved there, and the intercept is shifted back.

Semantics follow the usual linear-model conventions: rows with a missing
response or term are skipped; each factor's first level (numeric order for
numbers, binary string order for text) is the baseline; a term that is a
linear combination of earlier terms is aliased and gets a missing estimate;
p values are two-sided on the residual degrees of freedom.  Scoring adds a
``pred`` column with a Spark expression and fails on factor levels the model
never saw.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALIAS_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Term:
    name: str
    kind: str  # "factor" or "numeric"


def factor(name: str) -> Term:
    return Term(name, "factor")


def numeric(name: str) -> Term:
    return Term(name, "numeric")


@dataclass
class OlsModel:
    response: str
    terms: list[Term]
    levels: dict[str, list]
    names: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    df_residual: int
    sigma: float | None
    r_squared: float | None
    n: int
    coefficients: dict = field(default_factory=dict)

    def summary(self, spark: SparkSession) -> DataFrame:
        """One row per term: estimate, std_error, t_value, p_value (NULL for aliased terms)."""
        schema = T.StructType([
            T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
        ])
        rows = list(zip(self.names, self.estimate, self.std_error, self.t_value, self.p_value))
        return spark.createDataFrame(rows, schema)

    def prediction(self) -> Column:
        """Fitted value as a column expression; aliased terms contribute nothing."""
        expr = F.lit(self.coefficients.get(("(Intercept)", None), 0.0) or 0.0)
        for term in self.terms:
            col = F.col(term.name)
            if term.kind == "numeric":
                b = self.coefficients.get((term.name, None)) or 0.0
                expr = expr + F.lit(b) * col.cast("double")
                continue
            levels = self.levels[term.name]
            effects = F.create_map(*[
                v for lvl in levels for v in (F.lit(lvl), F.lit(self.coefficients.get((term.name, lvl)) or 0.0))
            ])
            effect = F.try_element_at(effects, col)
            checked = F.when(
                col.isNotNull() & effect.isNull(),
                F.raise_error(F.concat(F.lit(f"level not seen in training for {term.name}: "),
                                       col.cast("string"))).cast("double"),
            ).otherwise(effect)
            expr = expr + checked
        return expr

    def score(self, df: DataFrame, out: str = "pred") -> DataFrame:
        return df.withColumn(out, self.prediction())


def _t_two_sided_p(t: float, dof: int) -> float:
    """Two-sided p value of Student's t: I_x(dof/2, 1/2) with x = dof / (dof + t^2)."""
    if dof <= 0 or t is None or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function by its continued fraction (modified Lentz)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c if abs(1.0 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(log_front) * h / a


def _level_key(v):
    return (0, v) if isinstance(v, (int, float)) else (1, str(v))


class NothingToFit(ValueError):
    """There are no rows to train a model on."""


def fit_ols(df: DataFrame, response: str, terms: Sequence[Term], term_label=None) -> OlsModel:
    """Fit ``response ~ terms`` by least squares (see the module notes).

    ``term_label(term, level)`` names a coefficient; the default gives
    ``name=level`` for factor levels and ``name`` for numeric terms.
    """
    terms = list(terms)
    factors = [t.name for t in terms if t.kind == "factor"]
    nums = [t.name for t in terms if t.kind == "numeric"]
    used = [response, *factors, *nums]
    rows = df.select(*[F.col(c) for c in used])
    for c in used:
        rows = rows.where(F.col(c).isNotNull())
    y = F.col(response).cast("double")
    xs = {n: F.col(n).cast("double") for n in nums}
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vyy")]
    for i, a in enumerate(nums):
        aggs += [F.avg(xs[a]).alias(f"m{i}"), F.covar_pop(xs[a], y).alias(f"c{i}y")]
        for j, b in enumerate(nums):
            if j >= i:
                aggs.append(F.covar_pop(xs[a], xs[b]).alias(f"c{i}_{j}"))
    # One row per factor-level combination: bounded by the factors' level counts.
    cells = rows.groupBy(*factors).agg(*aggs).collect()
    if not cells:
        raise NothingToFit("no complete rows to fit")

    levels = {f: sorted({c[f] for c in cells}, key=_level_key) for f in factors}
    label = term_label or (lambda t, lvl: t.name if lvl is None else f"{t.name}={lvl}")
    columns = [("(Intercept)", None, None)]
    for t in terms:
        if t.kind == "numeric":
            columns.append((label(t, None), t.name, None))
        else:
            columns += [(label(t, lvl), t.name, lvl) for lvl in levels[t.name][1:]]
    p = len(columns)
    k = len(nums)

    n_c = np.array([c["n"] for c in cells], dtype=float)
    my_c = np.array([c["my"] for c in cells], dtype=float)
    vyy_c = np.array([c["vyy"] or 0.0 for c in cells], dtype=float)
    mx_c = np.array([[c[f"m{i}"] for i in range(k)] for c in cells], dtype=float).reshape(len(cells), k)
    cxy_c = np.array([[c[f"c{i}y"] or 0.0 for i in range(k)] for c in cells], dtype=float).reshape(len(cells), k)
    cxx_c = np.zeros((len(cells), k, k))
    for i in range(k):
        for j in range(i, k):
            v = np.array([c[f"c{i}_{j}"] or 0.0 for c in cells])
            cxx_c[:, i, j] = v
            cxx_c[:, j, i] = v
    n_total = float(n_c.sum())
    centre = (n_c[:, None] * mx_c).sum(axis=0) / n_total if k else np.zeros(0)
    dx = mx_c - centre  # cell mean offsets of the numeric terms

    # Design value of each (cell, column) for the cell-constant part.
    z = np.zeros((len(cells), p))
    num_index = {name: i for i, name in enumerate(nums)}
    for ci, c in enumerate(cells):
        for j, (_, tname, lvl) in enumerate(columns):
            if tname is None:
                z[ci, j] = 1.0
            elif lvl is None:
                z[ci, j] = dx[ci, num_index[tname]]
            else:
                z[ci, j] = 1.0 if c[tname] == lvl else 0.0
    num_cols = [j for j, (_, tname, lvl) in enumerate(columns) if tname is not None and lvl is None]
    gram = (z * n_c[:, None]).T @ z
    xty = (z * n_c[:, None]).T @ my_c
    for a, ja in enumerate(num_cols):
        ia = num_index[columns[ja][1]]
        xty[ja] += float((n_c * cxy_c[:, ia]).sum())
        for b, jb in enumerate(num_cols):
            ib = num_index[columns[jb][1]]
            gram[ja, jb] += float((n_c * cxx_c[:, ia, ib]).sum())

    # Sequential pivot-free elimination: a column whose residual norm, after
    # projecting on the kept earlier columns, is tiny relative to its own norm is aliased.
    kept: list[int] = []
    for j in range(p):
        if gram[j, j] <= 0:
            continue
        if kept:
            g_kk = gram[np.ix_(kept, kept)]
            g_kj = gram[kept, j]
            resid = gram[j, j] - g_kj @ np.linalg.solve(g_kk, g_kj)
        else:
            resid = gram[j, j]
        if resid > (ALIAS_TOLERANCE ** 2) * gram[j, j]:
            kept.append(j)
    g_kk = gram[np.ix_(kept, kept)]
    beta_k = np.linalg.solve(g_kk, xty[kept])
    beta = np.zeros(p)
    beta[kept] = beta_k

    # Residual sum of squares from the cell statistics (no second pass over the data).
    fitted_c = z @ beta
    b_num = np.array([beta[j] for j in num_cols]) if num_cols else np.zeros(0)
    order = [num_index[columns[j][1]] for j in num_cols]
    rss = 0.0
    for ci in range(len(cells)):
        within = vyy_c[ci]
        if len(order):
            cxy = cxy_c[ci, order]
            cxx = cxx_c[ci][np.ix_(order, order)]
            within += -2.0 * b_num @ cxy + b_num @ cxx @ b_num
        rss += n_c[ci] * (within + (my_c[ci] - fitted_c[ci]) ** 2)
    rss = max(rss, 0.0)
    tss = float((n_c * (vyy_c + (my_c - (n_c * my_c).sum() / n_total) ** 2)).sum())
    dof = int(round(n_total)) - len(kept)
    sigma2 = rss / dof if dof > 0 else float("nan")
    cov_k = np.linalg.inv(g_kk) * sigma2

    # Shift the intercept from the centred basis back to raw numeric values.
    shift = np.zeros(p)
    shift[0] = 1.0
    for j in num_cols:
        shift[j] = -centre[num_index[columns[j][1]]]
    estimate, std_error, t_value, p_value = [], [], [], []
    coefficients = {}
    pos = {j: i for i, j in enumerate(kept)}
    for j, (name, tname, lvl) in enumerate(columns):
        if j not in pos:
            estimate.append(None), std_error.append(None), t_value.append(None), p_value.append(None)
            continue
        if j == 0:
            a = np.array([shift[kk] for kk in kept])
            est = float(beta @ shift)
            var = float(a @ cov_k @ a)
        else:
            est = float(beta[j])
            var = float(cov_k[pos[j], pos[j]])
        se = math.sqrt(var) if var >= 0 and not math.isnan(var) else float("nan")
        tv = est / se if se and not math.isnan(se) else float("nan")
        estimate.append(est)
        std_error.append(None if math.isnan(se) else se)
        t_value.append(None if math.isnan(tv) else tv)
        pv = _t_two_sided_p(tv, dof)
        p_value.append(None if math.isnan(pv) else pv)
        coefficients[("(Intercept)", None) if j == 0 else (tname, lvl)] = est
    for f in factors:
        coefficients.setdefault((f, levels[f][0]), 0.0)
        for lvl in levels[f]:
            coefficients.setdefault((f, lvl), 0.0)
    return OlsModel(
        response=response, terms=terms, levels=levels, names=[c[0] for c in columns],
        estimate=estimate, std_error=std_error, t_value=t_value, p_value=p_value,
        df_residual=dof, sigma=math.sqrt(sigma2) if sigma2 == sigma2 else None,
        r_squared=(1.0 - rss / tss) if tss > 0 else None, n=int(round(n_total)),
        coefficients=coefficients,
    )
