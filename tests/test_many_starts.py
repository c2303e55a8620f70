"""Fits under losses with several minima, on rows that follow several rules at once."""

import numpy as np
import pytest

from gridfit.operators import many_starts
from gridfit.operators.many_starts import drawn_starts, fit_from_starts, majority_loss, row_sums
from gridfit.plans import fitting


@pytest.fixture(scope="module")
def mixed(spark):
    # Made-up rows: 45 % follow one rule, 30 % another, and the rest none.
    pick = np.random.default_rng(8)
    x = np.column_stack([pick.uniform(0, 50, (2000, 2)), np.ones(2000)])
    y = x @ [2.0, -1.0, 5.0] + pick.normal(0, 0.3, 2000)
    y[900:1500] = x[900:1500] @ [-3.0, 4.0, 90.0]
    y[1500:] = pick.uniform(-300, 300, 500)
    return spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double"), x, y


def test_majority_wins_wherever_the_search_begins(spark, mixed):
    rows, x, y = mixed
    starts = np.vstack([[[-3.0, 4.0, 90.0], [0.0, 0.0, 0.0]], drawn_starts(rows, 3, 60)])
    assert np.array_equal(starts[2:], drawn_starts(rows.repartition(5), 3, 60))
    models, losses = fit_from_starts(rows, starts)
    assert losses == pytest.approx([majority_loss(y, x @ m).sum() for m in models], rel=1e-9)
    assert (losses <= row_sums(rows, starts, majority_loss, slopes=False)[:, 0] + 1e-9).all()
    # The first start stays with the smaller group; the best one finds the larger.
    assert models[0] == pytest.approx([-3, 4, 90], abs=0.1)
    assert models[losses.argmin()] == pytest.approx([2, -1, 5], abs=0.1) and losses.min() < losses[0] - 100


def test_starts_that_meet_are_moved_once(mixed, monkeypatch):
    rows, x, y = mixed
    moved, sums = [], many_starts.row_sums

    def counted(rows, models, *rest):
        moved.append(len(models))
        return sums(rows, models, *rest)

    monkeypatch.setattr(many_starts, "row_sums", counted)
    starts = np.array([[2.0, -1.0, 5.0 + k / 100] for k in range(20)] + [[-3.0, 4.0, 90.0]])
    models, losses = fit_from_starts(rows, starts)
    # Two steps are tried for each way that is still followed: one for each of the two rules.
    assert moved[0] == 21 and max(moved[3:]) <= 4
    assert (models[:20] == models[0]).all() and models[0] == pytest.approx([2, -1, 5], abs=0.1)
    assert losses == pytest.approx([majority_loss(y, x @ m).sum() for m in models], rel=1e-9)
    assert models[20] == pytest.approx([-3, 4, 90], abs=0.1)


def test_any_other_loss_is_accepted(mixed):
    rows, x, y = mixed
    models, losses = fit_from_starts(rows, np.zeros((1, 3)), lambda label, at: (label - at) ** 2)
    assert models[0] == pytest.approx(np.linalg.lstsq(x, y, rcond=None)[0], rel=1e-4)


def test_stored_starts_are_reported(spark, sf0001, tmp_dir):
    best = fitting.fit_majority_rule(spark, sf0001, tmp_dir).first()
    starts = spark.read.parquet(f"{tmp_dir}/starts").collect()
    assert {r.set_id for r in fitting.read_sets(spark, sf0001).collect()} <= {r.set_id for r in starts}
    assert best.loss == min(r.loss for r in starts) and len(best.theta) == 4
    assert best.n == fitting.usable(spark, sf0001).count()


def test_no_rows(mixed):
    assert len(drawn_starts(mixed[0].limit(0), 3, 10)) == 0
