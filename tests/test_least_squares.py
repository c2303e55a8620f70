"""Closed-form fits and losses on values far from 0, and on dependent features."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridfit.operators import regression, triangular


def line(spark, start, noise=0.0, count=50):
    x = np.arange(count) + float(start)
    y = 2 * x + 3 + noise * np.sin(np.arange(count) ** 2)
    rows = [([float(a), 1.0], float(b), 1.0 + k % 3, "ab"[k % 2]) for k, (a, b) in enumerate(zip(x, y, strict=True))]
    return x, y, spark.createDataFrame(rows, "features array<double>, label double, weight double, grp string").repartition(7)


@pytest.mark.parametrize("start", [0, 1e6, 1e7, 1e9])
def test_lines_far_from_zero(spark, start):
    *_, rows = line(spark, start)
    for row in triangular.fit_least_squares(rows, ("grp",), True, dim=2).collect():
        assert row.status == "ok" and row.n == (50 if row.grp is None else 25)
        assert abs(row.theta[0] - 2) < 1e-8 and abs(row.theta[1] - 3) < 1e-8 * max(start, 1) and row.loss < 1e-8


@pytest.mark.parametrize("start", [1e6, 1e9])
@pytest.mark.parametrize("weight", [None, "weight"])
def test_small_residuals_of_large_values(spark, start, weight):
    x, y, rows = line(spark, start, noise=0.1)
    w = np.sqrt(1.0 + np.arange(50) % 3) if weight else np.ones(50)
    z = np.stack([x - x.mean(), np.ones(50)], 1)
    slope, middle = np.linalg.lstsq(z * w[:, None], (y - y.mean()) * w, rcond=None)[0]
    least = (((y - y.mean()) - z @ [slope, middle]) ** 2 * w * w).sum()
    row = triangular.fit_least_squares(rows, weight=weight, dim=2).first()
    assert row.theta[0] == pytest.approx(slope, rel=1e-8) and row.loss == pytest.approx(least, rel=1e-6)
    if not weight:
        sets = spark.createDataFrame([(1, row.theta), (2, [2.0, 3.0])], "set_id long, theta array<double>")
        loss = {r.set_id: r.loss for r in regression.model_loss(rows, sets, (), True, 2).collect()}
        truth = ((y - 2 * x - 3) ** 2).sum()
        assert loss[2] == pytest.approx(truth, rel=1e-5) and loss[1] <= loss[2]


def test_only_dependent_features_are_singular(spark):
    x = np.random.default_rng(1).normal(size=(200, 2)) * [1, 1e-5] + [5e8, 3]
    def status(third):
        rows = [([*map(float, a), float(b), 1.0], float(a[0] - b)) for a, b in zip(x, third, strict=True)]
        frame = spark.createDataFrame(rows, "features array<double>, label double")
        return triangular.fit_least_squares(frame).first().status
    assert status(x[:, 1] ** 2) == "ok"
    assert status(np.full(200, 0.1)) == status(np.zeros(200)) == status(2 * x[:, 1]) == "singular"


def test_groups_without_name_and_few_rows(spark):
    rows = spark.createDataFrame([([1.0, 1.0], 5.0, None), ([2.0, 1.0], 7.0, None), ([2.0, 1.0], 7.0, "one")],
                                 "features array<double>, label double, grp string")
    found = {(r.grp, r.n): (r.status, r.theta) for r in triangular.fit_least_squares(rows, ("grp",), dim=2).collect()}
    assert found["one", 1] == ("singular", None)
    assert found[None, 2][1] == pytest.approx([2, 3])
    assert triangular.fit_least_squares(rows.where(F.lit(False)), ("grp",), True, dim=2).collect() == []


def test_held_out_errors_equal_fits_without_the_row(spark):
    pick = np.random.default_rng(8)
    rows = []
    for name, count, start in (("a", 30, 0), ("b", 12, 1e6), ("few", 3, 0), ("alone", 6, 0), (None, 5, 0)):
        x = np.column_stack([pick.normal(size=(count, 2)) + start, np.ones(count)])
        if name == "alone":
            # Only the first row tells the first two features apart.
            x[1:, 0] = x[1:, 1]
        rows += [(len(rows) + k, v.tolist(), float(v.sum() + pick.normal()), name) for k, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "row_id long, features array<double>, label double, grp string").repartition(5)
    found = {r.row_id: r for r in triangular.held_out_errors(frame, "grp", 3).collect()}
    assert len(found) == len(rows)
    for row_id, x, label, name in rows:
        others = [(a, b) for k, a, b, g in rows if g == name and k != row_id]
        a, b = np.array([v for v, _ in others]), np.array([v for _, v in others])
        centre = np.array([a[:, 0].mean(), a[:, 1].mean(), 0])
        theta, _, rank, _ = np.linalg.lstsq(a - centre, b, rcond=1e-10)
        got = found[row_id]
        if rank < 3:
            assert got.error is None and got.prediction is None
        else:
            assert got.prediction == pytest.approx((np.array(x) - centre) @ theta, rel=1e-7, abs=1e-7)
            assert got.error == pytest.approx(label - got.prediction, abs=1e-7)
