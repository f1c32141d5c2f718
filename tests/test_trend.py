"""Least-squares trend fitting against numpy, with aliased terms and unseen levels."""

import numpy as np
import pytest

from afterhours.operators.trend import _t_two_sided_p, factor, fit_ols, numeric
from afterhours.plans import tax


def _synthetic(spark, years=range(2014, 2020), seed=3):
    # Made-up receipts for the test: quarter and sector effects, a yearly slope and noise.
    rng = np.random.default_rng(seed)
    rows = []
    for yr in years:
        for q in (1, 2, 3, 4):
            for s in ("Hotels", "Arts", "Restaurants"):
                y = 5e7 + 1e6 * q + {"Arts": 0, "Hotels": 3e6, "Restaurants": -2e6}[s] + 7e5 * (yr - 2014)
                rows.append((q, s, yr, float(y + rng.normal(0, 2e5))))
    return spark.createDataFrame(rows, "q int, s string, yr int, y double"), rows


def test_fit_matches_numpy(spark):
    df, rows = _synthetic(spark)
    m = fit_ols(df, "y", [factor("q"), numeric("yr"), factor("s")])
    assert m.names == ["(Intercept)", "q=2", "q=3", "q=4", "yr", "s=Hotels", "s=Restaurants"]
    x = np.array([[1, q == 2, q == 3, q == 4, yr, s == "Hotels", s == "Restaurants"] for q, s, yr, _ in rows], float)
    y = np.array([r[3] for r in rows])
    beta = np.linalg.solve(x.T @ x, x.T @ y)
    resid = y - x @ beta
    cov = resid @ resid / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)
    np.testing.assert_allclose(m.estimate, beta, rtol=1e-7)
    np.testing.assert_allclose(m.std_error, np.sqrt(np.diag(cov)), rtol=1e-6)
    pred = np.array([r.pred for r in m.score(df).orderBy("yr", "q", "s").collect()])
    order = sorted(range(len(rows)), key=lambda i: (rows[i][2], rows[i][0], rows[i][1]))
    np.testing.assert_allclose(pred, (x @ beta)[order], rtol=1e-9)


def test_t_distribution_p_values():
    assert _t_two_sided_p(2.0, 10) == pytest.approx(0.0733880, abs=1e-6)
    assert _t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert _t_two_sided_p(3.0, 1000) == pytest.approx(0.0027665, abs=2e-5)


def test_aliased_term_gets_no_estimate(spark):
    df, _ = _synthetic(spark, years=[2019])
    m = fit_ols(df, "y", [factor("q"), numeric("yr"), factor("s")])
    assert m.estimate[m.names.index("yr")] is None
    assert all(e is not None for n, e in zip(m.names, m.estimate) if n != "yr")
    assert m.score(df).where("pred is null").count() == 0


def test_unseen_level_fails_the_job(spark):
    df, _ = _synthetic(spark)
    m = fit_ols(df, "y", [factor("q"), numeric("yr"), factor("s")])
    new = spark.createDataFrame([(1, "Brand New", 2021, 1.0)], "q int, s string, yr int, y double")
    with pytest.raises(Exception):
        m.score(new).collect()


def test_wage_model_on_real_rows_matches_numpy(spark, sf001):
    from afterhours.sources.tables import Tables

    prepared = tax.prepare_wage(Tables(spark, sf001).wage_tax)
    train = prepared.where("year < 2020 and total is not null").toPandas()
    model = tax.fit_wage_trend(prepared)
    cols = ["(Intercept)"] + [f"fiscal_quarter={q}" for q in (2, 3, 4)]
    sectors = sorted(train.sector.unique())
    x = np.column_stack([np.ones(len(train))] + [(train.fiscal_quarter == q).values for q in (2, 3, 4)]
                        + [(train.sector == s).values for s in sectors[1:]]).astype(float)
    beta, *_ = np.linalg.lstsq(x, train.total.values, rcond=None)
    names = cols + [f"sector={s}" for s in sectors[1:]]
    est = dict(zip(model.names, model.estimate))
    for n, b in zip(names, beta):
        assert est[n] == pytest.approx(b, rel=1e-7, abs=1e-3)
