"""Least squares by orthogonal reduction.

``A'A`` squares the spread of a table's values: with timestamps or ids as features, the
digits that tell rows apart are lost. Here every task reduces its rows of ``[A | label]`` to a
small triangle with the same column products (a QR factor). Triangles are stacked and reduced
again, first per group of tasks and then per group of rows, so that no task receives more than
a bounded share. A triangle gives the fit, and the loss of any parameters, without subtracting
large sums.

All values are first moved towards 0, by multiples of the last feature (the intercept term).
That changes the parameters in a known way and leaves the residuals as they are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridfit.functions.linalg import all_finite, feature, is_finite

#: Triangles of so many groups of tasks are merged side by side.
MERGES = 64
#: Rows that tell roughly where a table's values lie.
CENTRE_ROWS = 1000
#: Features are dependent if their directions, scaled to length 1, differ by less than this.
DEPENDENT = 1e-13
#: A row with less than this left of its leverage alone decides one of the parameters.
SETTLED = 1e-10


def _reduced(rows: np.ndarray) -> np.ndarray:
    """The triangle of a matrix, with zeros for missing rows."""
    out = np.zeros((rows.shape[1], rows.shape[1]))
    triangle = np.linalg.qr(rows, mode="r")
    out[:len(triangle)] = triangle
    return out


class Triangle:
    """The reduced rows of one group: all that a fit and a loss need."""

    def __init__(self, values: Sequence[float], centre: Sequence[float]):
        size = len(centre)
        self.rows, self.centre = np.asarray(values, float).reshape(size, size), np.asarray(centre, float)

    def independent(self) -> bool:
        """Whether the features don't depend on each other."""
        features = self.rows[:-1, :-1]
        scale = np.linalg.norm(features, axis=0)
        return (np.isfinite(self.rows).all() and (scale > 0).all()
                and np.linalg.svd(features / scale, compute_uv=False).min() > DEPENDENT * len(scale))

    def fit(self) -> np.ndarray | None:
        """The parameters of the smallest loss; none if features depend on each other."""
        if not self.independent():
            return None
        features, label = self.rows[:-1, :-1], self.rows[:-1, -1]
        scale = np.linalg.norm(features, axis=0)
        theta = np.linalg.solve(features / scale, label) / scale
        moved = [*theta[:-1].tolist(), -1.0]
        theta[-1] = theta[-1] - math.sumprod(moved, [*self.centre[:-2].tolist(), self.centre[-1]])
        return theta

    def least_loss(self) -> float:
        return float(self.rows[-1, -1] ** 2)

    def loss(self, theta: np.ndarray) -> float:
        """The sum of squared residuals at any parameters."""
        last = math.sumprod([*theta.tolist(), -1.0], [*self.centre[:-2].tolist(), 1.0, self.centre[-1]])
        return float(((self.rows @ [*theta[:-1], last, -1.0]) ** 2).sum())


def centre_of(rows: DataFrame, dim: int, features: str = "features", label: str = "label") -> list[float]:
    """Averages of the features and the label over the first ``CENTRE_ROWS`` usable rows; 0 for the last feature.

    Any values near the table's own serve; they change how exact a result is, not what it means.
    """
    some = rows.where((F.size(features) == dim) & all_finite(features) & is_finite(F.col(label))).limit(CENTRE_ROWS)
    means = some.agg(*[F.avg(feature(j, features)) for j in range(dim - 1)], F.lit(0.0), F.avg(label)).first()
    return [float(x or 0) for x in means]


def triangles(rows: DataFrame, dim: int, by: Sequence[str] = (), weight: str | None = None, total: bool = False,
              features: str = "features", label: str = "label",
              centre: Sequence[float] | None = None) -> tuple[DataFrame, list[float]]:
    """Per group: ``n`` and the values of its ``triangle``; with them, the centre of all values.

    ``weight`` names a column of weights, none of them negative. With ``total``, or without
    groups, a further row with ``is_total`` stands for all rows. ``centre`` comes from
    ``centre_of``; give it if reading the first of ``rows`` is expensive.
    """
    by = list(by)
    total = total or not by
    centre = list(centre or centre_of(rows, dim, features, label))
    keys = [T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name in by]
    keys.sort(key=lambda f: by.index(f.name))
    schema = T.StructType([*keys, T.StructField("is_total", T.BooleanType()), T.StructField("cell", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("triangle", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        held: dict = {}
        for pdf in batches:
            if not len(pdf):
                continue
            values = np.column_stack([np.stack(pdf[features].to_numpy()).astype(float), pdf[label].to_numpy(float)])
            # One product at a time: a value close to its centre then loses no digits.
            values -= values[:, [dim - 1]] * np.array(centre)
            if weight:
                values *= np.sqrt(pdf[weight].to_numpy(float))[:, None]
            groups = {(False, *(k if isinstance(k, tuple) else (k,))): at
                      for k, at in pdf.groupby(by, dropna=False, sort=False).indices.items()} if by else {}
            if total:
                groups[True, *[None] * len(by)] = slice(None)
            for key, at in groups.items():
                # A missing key is not equal to itself.
                key = tuple(None if x != x else x for x in key)
                n, before = held.get(key, (0, np.empty((0, dim + 1))))
                held[key] = n + len(values[at]), _reduced(np.vstack([before, values[at]]))
        if held:
            cell = TaskContext.get().partitionId() % MERGES
            yield pd.DataFrame([[*key[1:], key[0], cell, n, x.ravel().tolist()] for key, (n, x) in held.items()],
                               columns=schema.names)

    def merged(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.head(1).copy()
        stacked = np.vstack([np.reshape(x, (dim + 1, dim + 1)) for x in pdf["triangle"]])
        out["n"], out["triangle"] = pdf["n"].sum(), [_reduced(stacked).ravel().tolist()]
        return out

    columns = dict.fromkeys([*by, features, label, *([weight] if weight else [])])
    parts = rows.select(*columns).mapInPandas(partial, schema)
    for level in (["cell"], []):
        parts = parts.groupBy(*by, "is_total", *level).applyInPandas(merged, schema)
    return parts.drop("cell"), centre


def fit_least_squares(rows: DataFrame, by: Sequence[str] = (), total: bool = False, weight: str | None = None,
                      dim: int = 4, centre: Sequence[float] | None = None) -> DataFrame:
    """Per group: ``theta`` of the smallest sum of squared residuals, that ``loss``, ``n`` and ``status``.

    ``status`` is 'ok', or 'singular' if the features of the group's rows depend on each other;
    theta and loss are then null. With ``total``, a row with null keys fits all rows together.
    """
    found, centre = triangles(rows, dim, by, weight, total, centre=centre)
    keys = [f for f in found.schema.fields if f.name in by]
    schema = T.StructType([*keys, T.StructField("theta", T.ArrayType(T.DoubleType())), T.StructField("loss", T.DoubleType()),
                           T.StructField("n", T.LongType()), T.StructField("status", T.StringType())])

    def solve(batches):
        for pdf in batches:
            fits = [Triangle(x, centre) for x in pdf["triangle"]]
            thetas = [x.fit() for x in fits]
            out = pdf[[f.name for f in keys]].copy()
            out["theta"] = [None if x is None else x.tolist() for x in thetas]
            out["loss"] = [None if x is None else fit.least_loss() for x, fit in zip(thetas, fits, strict=True)]
            out["n"], out["status"] = pdf["n"], ["singular" if x is None else "ok" for x in thetas]
            yield out

    return found.mapInPandas(solve, schema)


def held_out_errors(rows: DataFrame, by: str, dim: int = 4, centre: Sequence[float] | None = None) -> DataFrame:
    """Per row: the ``prediction`` of a fit on all other rows of its group, and the ``error``.

    Nothing is fitted again. A row pulls its own prediction towards its label by its leverage,
    the squared length of its features measured in the group's triangle; dividing the residual
    by what is left of 1 takes that pull away. Both results are null if the other rows alone
    don't settle the parameters. ``rows`` have ``row_id``, ``features``, ``label`` and ``by``.
    """
    found, centre = triangles(rows, dim, (by,), centre=centre)
    kind = rows.schema[by].dataType

    def measures(batches):
        for pdf in batches:
            out = []
            for key, values in zip(pdf[by], pdf["triangle"], strict=True):
                triangle = Triangle(values, centre)
                if triangle.independent():
                    inverse = np.linalg.inv(triangle.rows[:-1, :-1])
                    out.append([key, inverse.T.ravel().tolist(), (inverse @ triangle.rows[:-1, -1]).tolist()])
            yield pd.DataFrame(out, columns=["_group", "_inverse", "_theta"])

    schema = T.StructType([T.StructField("_group", kind), T.StructField("_inverse", T.ArrayType(T.DoubleType())),
                           T.StructField("_theta", T.ArrayType(T.DoubleType()))])
    joined = rows.join(found.mapInPandas(measures, schema), F.col(by).eqNullSafe(F.col("_group")), "left")
    last = feature(dim - 1)
    moved = [feature(j) - last * F.lit(c) for j, c in enumerate(centre[:-2])] + [last]
    residual = F.col("label") - last * F.lit(centre[-1])
    for j, x in enumerate(moved):
        residual = residual - x * F.col("_theta")[j]
    lengths = [sum((x * F.col("_inverse")[k * dim + j] for j, x in enumerate(moved)), F.lit(0.0)) for k in range(dim)]
    left = F.lit(1.0) - sum((x * x for x in lengths), F.lit(0.0))
    error = F.when(left > SETTLED, residual / left)
    return joined.select("row_id", by, "label", error.alias("error")).select(
        "row_id", by, (F.col("label") - F.col("error")).alias("prediction"), "error")
