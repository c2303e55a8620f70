import math

import numpy as np
import pytest

from gridfit.operators import descent as D
from gridfit.operators import regression as R
from gridfit.operators import triangular

from .fixtures import line_points


def stats_of(df, dim, weight=None):
    row = R.gram_stats(df, dim, (), weight=weight, total=True).collect()[0]
    return D.Stats.from_row(row.xtx, row.xty, row.yty, row.n)


def test_line_fit(spark):
    fit = triangular.fit_least_squares(line_points(spark), ("grp",), True, None, 2).collect()
    for r in fit:
        assert r.status == "ok"
        assert np.allclose(r.theta, [2.04, 1.0])
        assert math.isclose(r.loss, 0.072, rel_tol=1e-9)


def test_weighted_line_fit(spark):
    r = triangular.fit_least_squares(line_points(spark, (1.0, 1.0, 1.0, 5.0)), (), True, "weight", 2).collect()[0]
    assert np.allclose(r.theta, [2.021053, 1.031579], atol=1e-6)
    same = triangular.fit_least_squares(line_points(spark, (3.0, 3.0, 3.0, 3.0)), (), True, "weight", 2).collect()[0]
    assert np.allclose(same.theta, [2.04, 1.0])


def test_polynomial_degree_two_is_the_line(spark):
    from pyspark.sql import functions as F
    df = R.polynomial_features(line_points(spark), F.col("features")[0], 2)
    st = stats_of(df, 3)
    theta, status = D.solve(st)
    assert status == "ok"
    base = triangular.fit_least_squares(line_points(spark), (), True, None, 2).collect()[0]
    assert st.loss(theta) <= base.loss + 1e-9


def test_singular_design(spark):
    df = spark.createDataFrame([(i, [1.0, 1.0], float(i), 1.0, "g") for i in range(5)],
                               "row_id long, features array<double>, label double, weight double, grp string")
    assert triangular.fit_least_squares(df, (), True, None, 2).collect()[0].status == "singular"


def test_loss_gradient_and_numeric_gradient_at_zero(spark):
    pts = line_points(spark)
    sets = spark.createDataFrame([(1, [0.0, 0.0])], "set_id long, theta array<double>")
    loss = R.model_loss(pts, sets, (), True, 2).collect()[0]
    assert math.isclose(loss.loss, 169.72, rel_tol=1e-12)
    g = {r.dim: r.gradient for r in R.loss_gradient(pts, sets, 2).collect()}
    assert np.allclose([g[0], g[1]], [-142.4, -48.8])
    ng = {r.dim: r.gradient for r in R.numeric_gradient(pts, sets, 1e-3, 2).collect()}
    # Forward differences equal the analytic gradient plus h * sum x_j^2.
    assert math.isclose(ng[0], -142.4 + 1e-3 * 30, rel_tol=1e-9)
    assert math.isclose(ng[1], -48.8 + 1e-3 * 4, rel_tol=1e-9)


def test_one_step_and_divergence(spark):
    st = stats_of(line_points(spark), 2)
    theta, loss, t, status, _ = D.descend(st, [0, 0], lambda t: 0.01, "sum", 1)
    assert np.allclose(theta, [1.424, 0.488]) and math.isclose(loss, 18.812096, rel_tol=1e-9)
    *_, status = D.descend(st, [0, 0], lambda t: 0.05, "sum", 500)[:4]
    assert status == "diverged"
    assert math.isclose(1 / D.largest_eigenvalue(st), 0.029939, rel_tol=1e-4)


def test_descent_converges_to_least_squares(spark):
    st = stats_of(line_points(spark), 2)
    theta, _, _, status, _ = D.descend(st, [0, 0], lambda t: 0.02, "sum", 20000, 1e-10)
    assert status == "converged" and np.allclose(theta, [2.04, 1.0], atol=1e-8)
    th2, loss2, _ = D.steepest_descent_exact(st, [0, 0], 500, 1e-12)
    assert np.allclose(th2, [2.04, 1.0], atol=1e-6)


def test_exact_line_search_examples(spark):
    st = stats_of(line_points(spark), 2)
    assert math.isclose(D.exact_alpha(D.Line(st, [0, 0])), 0.01496959, rel_tol=1e-6)
    # The loss theta1^2 + 3 theta2^2 as a two-row table.
    df = spark.createDataFrame([(1, [1.0, 0.0], 0.0, 1.0, "g"), (2, [0.0, 1.0], 0.0, 3.0, "g")],
                               "row_id long, features array<double>, label double, weight double, grp string")
    st2 = stats_of(df, 2, "weight")
    line = D.Line(st2, [1, 1])
    assert np.allclose(line.g, [2, 6])
    assert math.isclose(D.exact_alpha(line), 5 / 28, rel_tol=1e-12)


def test_golden_section_example(spark):
    # x^2 - 6x + 15 as a weighted two-row table over one feature.
    df = spark.createDataFrame([(1, [1.0], 0.0, 0.4, "g"), (2, [1.0], 5.0, 0.6, "g")],
                               "row_id long, features array<double>, label double, weight double, grp string")
    st = stats_of(df, 1, "weight")
    assert math.isclose(st.loss(np.array([3.0])), 6.0, rel_tol=1e-12)
    line = D.Line(st, [0.0])
    hi, _ = D.bracket(line)
    assert hi / 4 < 0.5 < hi
    for search in (D.golden_section, D.bisection):
        a, _ = search(line, hi)
        assert math.isclose(a, 0.5, rel_tol=1e-6)
    c = D.GOLDEN
    assert math.isclose(4 - c * 4, 1.527864, rel_tol=1e-6)
    assert math.isclose(0 + c * 4, 2.472136, rel_tol=1e-6)


def test_schedules():
    assert math.isclose(D.step_size("exponential", 0.1, 0.5, None, None, 2), 0.036788, rel_tol=1e-5)
    assert math.isclose(D.step_size("inverse", 0.1, 0.5, None, None, 2), 0.05)
    assert math.isclose(D.step_size("step", 0.1, None, 0.5, 2, 2), 0.05)
    assert D.step_size("constant", 0.1, None, None, None, 9) == 0.1


def test_wide_statistics_match_unrolled(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3).tolist(), float(rng.normal()), 1.0, "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label double, weight double, grp string")
    a = {(r.grp, r.is_total): r for r in R.gram_stats(df, 3, ("grp",), total=True).collect()}
    b = {(r.grp, r.is_total): r for r in R._gram_stats_wide(df, 3, ["grp"], None, True, "features", "label").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].n == b[k].n
        assert np.allclose(a[k].xtx, b[k].xtx) and np.allclose(a[k].xty, b[k].xty)


def test_clean_points_reasons(spark):
    # Made-up rows, one per failure reason, plus a repeated row.
    rows = [(1, [1.0, 2.0, 3.0, 1.0], 1.0, None, "a"), (1, [1.0, 2.0, 3.0, 1.0], 1.0, None, "a"),
            (2, None, 1.0, 1.0, "a"), (3, [1.0, 1.0, 1.0], 1.0, 1.0, "a"),
            (4, [1.0, float("nan"), 1.0, 1.0], 1.0, 1.0, "a"), (5, [1.0, 1.0, 1.0, 1.0], None, 1.0, "a"),
            (6, [1.0, 1.0, 1.0, 1.0], float("inf"), 1.0, "a")]
    df = spark.createDataFrame(rows, "row_id long, features array<double>, label double, weight double, grp string")
    got = {r.row_id: r.reason for r in R.clean_points(df).collect()}
    assert got == {1: None, 2: "NULL_FEATURES", 3: "BAD_ARITY", 4: "NON_FINITE_FEATURE",
                   5: "NULL_LABEL", 6: "NON_FINITE_LABEL"}


def test_losses_of_many_parameter_sets(spark):
    pts = line_points(spark)
    sets = spark.range(20_000).selectExpr("id as set_id", "array(id / 1000, 1.0D) as theta")
    rows = [(r.features, r.label) for r in pts.collect()]
    losses = R.model_loss(pts, sets, (), True, 2).collect()
    slopes = {r.set_id: r.gradient for r in R.loss_gradient(pts, sets, 2).where("dim = 0").collect()}
    assert len(losses) == len(slopes) == 20_000
    for r in losses[::997]:
        off = [y - r.set_id / 1000 * x[0] - x[1] for x, y in rows]
        assert math.isclose(r.loss, sum(e * e for e in off), rel_tol=1e-9)
        assert math.isclose(slopes[r.set_id], -2 * sum(e * x[0] for e, (x, _) in zip(off, rows)), abs_tol=1e-9)


def test_polynomial_over_years(spark):
    # Made-up series: exact parabolas over years, and one group with two distinct years.
    rows = [("a", float(x), 3.0 - 2 * (x - 2005) + 0.5 * (x - 2005) ** 2) for x in range(2000, 2011)]
    rows += [(None, float(x), 1.0 + (x - 2020) ** 2) for x in range(2015, 2026)]
    rows += [("two", 2000.0, 1.0), ("two", 2001.0, 2.0), ("two", 2001.0, 3.0)]
    df = spark.createDataFrame(rows, "grp string, x double, label double")
    fits = {r.grp: r for r in R.fit_polynomial(df, df.x, 2, "grp").collect()}
    assert fits["two"].status == "singular" and fits["two"].theta is None
    for group, x, label in rows[:22]:
        c = fits[group].theta
        assert fits[group].status == "ok" and abs(c[0] + c[1] * x + c[2] * x * x - label) < 1e-6
