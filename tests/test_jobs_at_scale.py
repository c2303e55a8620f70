"""Jobs over the sf0.01 tables checked against brute-force computations."""

import math

import numpy as np
import pytest

from gridfit.operators import descent as D
from gridfit.plans import fitting, patients


@pytest.fixture(scope="module")
def usable_rows(spark, sf001):
    pdf = fitting.usable(spark, sf001).toPandas()
    return pdf, np.stack(pdf.features.to_numpy()), pdf.label.to_numpy()


def test_least_squares_matches_numpy(spark, sf001, usable_rows):
    pdf, X, y = usable_rows
    for r in fitting.fit_least_squares(spark, sf001).collect():
        m = (pdf.grp == r.grp).to_numpy() if r.grp else np.ones(len(pdf), bool)
        th = np.linalg.lstsq(X[m], y[m], rcond=None)[0]
        assert np.allclose(r.theta, th, rtol=1e-9, atol=1e-9)
        assert math.isclose(r.loss, ((y[m] - X[m] @ th) ** 2).sum(), rel_tol=1e-9)


def test_batch_gd_matches_row_by_row_descent(spark, sf001, usable_rows):
    pdf, X, y = usable_rows
    got = {r.grp: r for r in fitting.fit_batch_gd(spark, sf001).collect()}
    for grp, r in got.items():
        m = (pdf.grp == grp).to_numpy()
        Xg, yg, n = X[m], y[m], m.sum()
        theta = np.zeros(4)
        for _ in range(r.iterations):
            theta = theta - 0.001 * (-2.0 / n) * (Xg.T @ (yg - Xg @ theta))
        assert np.allclose(r.theta, theta, rtol=1e-7, atol=1e-9)


def test_line_searches_agree(spark, sf001):
    exact = {r.set_id: r for r in fitting.line_search_exact(spark, sf001).collect()}
    for job in (fitting.line_search_bisection, fitting.line_search_golden):
        for r in job(spark, sf001).collect():
            assert math.isclose(r.alpha, exact[r.set_id].alpha, rel_tol=1e-5)
    for r in fitting.line_search_bracket(spark, sf001).collect():
        assert r.alpha_max / 4 < exact[r.set_id].alpha < r.alpha_max


def test_descent_with_line_search_never_rises(spark, sf001):
    ls = {r.grp: r.loss for r in fitting.fit_least_squares(spark, sf001).collect()}
    for r in fitting.gd_with_line_search(spark, sf001).collect():
        assert r.loss >= ls[r.grp] * (1 - 1e-9)


def test_patient_fit_generalizes(spark, sf001):
    got = {r.split: r for r in patients.patient_target_fit(spark, sf001).collect()}
    assert got["test"].accuracy >= 0.70
    assert abs(got["test"].accuracy - got["train"].accuracy) <= 0.05


def _mask(pdf, grp):
    return (pdf.grp == grp).to_numpy() if grp else np.ones(len(pdf), bool)


def test_weighted_fit_matches_numpy(spark, sf001, usable_rows):
    pdf, X, y = usable_rows
    w = pdf.weight.to_numpy(dtype=float)
    for r in fitting.fit_weighted(spark, sf001).collect():
        m = _mask(pdf, r.grp) & ~np.isnan(w)
        sw = np.sqrt(w[m])
        th = np.linalg.lstsq(X[m] * sw[:, None], y[m] * sw, rcond=None)[0]
        assert np.allclose(r.theta, th, rtol=1e-8, atol=1e-8)
        assert r.n == m.sum()


def test_polynomial_fit_matches_numpy(spark, sf001, usable_rows):
    pdf, X, y = usable_rows
    for r in fitting.fit_polynomial(spark, sf001).collect():
        m = _mask(pdf, r.grp)
        x = X[m, 0]
        A = np.stack([np.ones_like(x), x, x * x], axis=1)
        th = np.linalg.lstsq(A, y[m], rcond=None)[0]
        assert np.allclose(r.theta, th, rtol=1e-6, atol=1e-6)
        assert math.isclose(r.loss, ((y[m] - A @ th) ** 2).sum(), rel_tol=1e-6)


def test_smooth_absolute_fit_is_close_to_the_minimum(spark, sf001, usable_rows, tmp_dir):
    pdf, X, y = usable_rows
    fits = fitting.fit_smooth_absolute(spark, sf001, tmp_dir).collect()
    assert len(fits) == pdf.grp.nunique(dropna=False)
    for r in fits:
        m = _mask(pdf, r.grp)
        theta = np.linalg.lstsq(X[m], y[m], rcond=None)[0]
        for _ in range(300):  # reweighted least squares: slow, but never misses the minimum
            w = (1 + (y[m] - X[m] @ theta) ** 2) ** -0.25
            theta = np.linalg.lstsq(X[m] * w[:, None], y[m] * w, rcond=None)[0]
        loss = lambda t: (np.sqrt(1 + (y[m] - X[m] @ t) ** 2) - 1).sum()
        assert math.isclose(r.loss, loss(np.array(r.theta)), rel_tol=1e-9) and r.n == m.sum()
        assert r.loss <= 1.001 * loss(theta)
    history = spark.read.parquet(f"{tmp_dir}/history")
    assert history.columns == ["grp", "update", "step", "loss"] and history.where("step > 0").count() > 0


def test_step_limits_match_eigenvalues(spark, sf001, usable_rows):
    pdf, X, _ = usable_rows
    for r in fitting.stable_step_limit(spark, sf001).collect():
        m = _mask(pdf, r.grp)
        lam = np.linalg.eigvalsh(X[m].T @ X[m]).max()
        assert math.isclose(r.lambda_max, lam, rel_tol=1e-9)
        assert math.isclose(r.alpha_limit, 1 / lam, rel_tol=1e-9)


def test_train_test_split_by_row_id(spark, sf001, usable_rows):
    pdf, X, y = usable_rows
    test = (pdf.row_id % 5 == 0).to_numpy()
    for r in fitting.train_test_loss(spark, sf001).collect():
        g = _mask(pdf, r.grp)
        th = np.linalg.lstsq(X[g & ~test], y[g & ~test], rcond=None)[0]
        m = g & (test if r.split == "test" else ~test)
        loss = ((y[m] - X[m] @ th) ** 2).sum()
        assert r.n == m.sum() and math.isclose(r.loss, loss, rel_tol=1e-8)


def test_sweep_matches_row_by_row_descent(spark, sf001, usable_rows):
    _, X, y = usable_rows
    rules = {r.rule_id: r.asDict() for r in spark.read.parquet(f"{sf001}/step_rules.parquet").collect()}
    hist = {}
    for r in fitting.sweep_schedules(spark, sf001).collect():
        hist.setdefault(r.rule_id, {})[r.iteration] = r
    for rid, rows in hist.items():
        rule = rules[rid]
        scale = 1 / len(y) if rule["reduction"] == "mean" else 1.0
        theta = np.zeros(4)
        for t in sorted(rows):
            r = rows[t]
            res = y - X @ theta
            assert np.allclose(r.theta, theta, rtol=1e-7, atol=1e-9)
            assert math.isclose(r.loss, (res @ res) * scale, rel_tol=1e-7)
            theta = theta - r.alpha * (-2 * scale) * (X.T @ res)


def test_multistart_marks_the_best(spark, sf001):
    rows = fitting.fit_multistart(spark, sf001).collect()
    finite = [r for r in rows if r.loss is not None and math.isfinite(r.loss)]
    best = min(finite, key=lambda r: (r.loss, r.set_id))
    assert [r.set_id for r in rows if r.best] == [best.set_id]


def test_wide_fit_matches_numpy(spark, sf001):
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    rows = [(np.asarray(e, float), float(l)) for e, l in zip(emb.embedding, emb.label)
            if e is not None and len(e) == 64 and l is not None and np.all(np.isfinite(e))]
    X = np.stack([np.append(e, 1.0) for e, _ in rows])
    y = np.array([l for _, l in rows])
    r = fitting.embeddings_wide_fit(spark, sf001).collect()[0]
    th = np.linalg.lstsq(X, y, rcond=None)[0]
    assert r.status == "ok" and r.n == len(y)
    assert math.isclose(r.loss, ((y - X @ th) ** 2).sum(), rel_tol=1e-6)


def test_stochastic_fits_descend(spark, sf001):
    first = {r.grp: r for r in fitting.fit_minibatch_gd(spark, sf001).collect()}
    again = {r.grp: r for r in fitting.fit_minibatch_gd(spark, sf001).collect()}
    assert all(first[g].theta == again[g].theta for g in first)  # batches are reproducible
    epochs = fitting.fit_sharded_sgd(spark, sf001).orderBy("epoch").collect()
    assert epochs[-1].loss < epochs[0].loss


def test_approximate_queries_within_bounds(spark, sf001):
    from gridfit.plans import mazes

    exact = mazes.duplicate_layouts(spark, sf001).collect()
    approx = mazes.approx_distinct_layouts(spark, sf001).collect()[0]
    distinct = approx.n_valid - sum(r.n_copies - 1 for r in exact)
    assert abs(approx.layouts - distinct) <= 0.05 * distinct
    sizes = sorted(r[1] for r in spark.read.parquet(f"{sf001}/maze_cells.parquet")
                   .groupBy("maze_id").count().collect())
    n = len(sizes)
    for r in mazes.approx_maze_size_quantiles(spark, sf001).collect():
        lo = sum(s < r.size for s in sizes)
        hi = sum(s <= r.size for s in sizes)
        assert r.n_mazes == n
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
