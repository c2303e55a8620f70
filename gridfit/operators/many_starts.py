"""One linear model under any row loss, searched from many starts at once.

A loss that forgives rows far from the model has many local minima, so where a search begins
decides where it ends. All starts are moved in the same scan of the rows: each task returns, per
model, the sum of losses, its slope and two matrices of curvature, all taken from differences of
the loss itself. From these follow two steps to try, and the next scan tells which one helped.
The number of scans doesn't depend on the number of starts. A start that comes upon the way of a
better one is not moved further: it ends where the other one ends.

Models are of parameter size: the driver holds all starts, some thousands at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.session import stage

#: Loss of every row by arrays of labels and predictions.
RowLoss = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Distance of the predictions whose losses are compared.
STEP = 1e-3
#: Rows times models worked on together in a task: few enough to stay in the processor's cache.
BLOCK = 1 << 14
_PACKED = ["packed_features", "packed_labels"]


def majority_loss(label: np.ndarray, prediction: np.ndarray) -> np.ndarray:
    """Next to nothing for a row close to the model, about 1 for any other."""
    square = (label - prediction) ** 2
    return square / (4 + square)


def _sums(x: np.ndarray, y: np.ndarray, models: np.ndarray, loss: RowLoss, slopes: bool) -> np.ndarray:
    """Per model: the loss and, with ``slopes``, its gradient, second derivative and weights."""
    label, at = y[:, None], x @ models.T
    here = loss(label, at)
    if not slopes:
        return here.sum(0)[:, None]
    above, below = loss(label, at + STEP), loss(label, at - STEP)
    slope, curve = (above - below) / (2 * STEP), (above - 2 * here + below) / STEP ** 2
    off = at - label
    # The squared error that has the same slope at the row: its weight, if it pulls to the label.
    weight = np.maximum(np.where(np.abs(off) > STEP, slope / np.where(off == 0, 1, off), curve), 0)
    products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
    return np.hstack([here.sum(0)[:, None], slope.T @ x, curve.T @ products, weight.T @ products])


def packed(rows: DataFrame) -> DataFrame:
    """Rows (features, label) as blocks of plain numbers, which every further scan reads at once."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [x.to_numpy(zero_copy_only=False).astype(float) for x in (batch.column(0).flatten(), batch.column(1))]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in numbers], _PACKED)

    return rows.select("features", "label").mapInArrow(pack, ", ".join(f"{x} binary" for x in _PACKED))


def row_sums(rows: DataFrame, models: np.ndarray, loss: RowLoss, slopes: bool = True) -> np.ndarray:
    """``_sums`` over all rows (features, label) or ``packed`` rows, one line per model, added up before the shuffle."""
    blocks = rows if rows.columns == _PACKED else packed(rows)
    dim = models.shape[1]
    width = 1 + slopes * (dim + 2 * dim * dim)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), width))
        size = max(BLOCK // len(models), 1)
        for batch in batches:
            for features, labels in zip(*batch.columns, strict=True):
                x, y = np.frombuffer(features.as_buffer()).reshape(-1, dim), np.frombuffer(labels.as_buffer())
                for at in range(0, len(y), size):
                    total += _sums(x[at:at + size], y[at:at + size], models, loss, slopes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(models))), *map(pa.array, total.T)],
                                         ["model", *(f"s{k}" for k in range(width))])

    names = [f"s{k}" for k in range(width)]
    parts = blocks.mapInArrow(partial, ", ".join(["model long", *(f"{x} double" for x in names)]))
    found = parts.groupBy("model").agg(*[F.sum(x).alias(x) for x in names]).toPandas().sort_values("model")
    return found[names].to_numpy()


def drawn_starts(rows: DataFrame, dim: int, count: int) -> np.ndarray:
    """Models that each go through ``dim`` rows, drawn by hash and so alike in any order of rows."""
    drawn = rows.select("features", "label").orderBy(F.xxhash64("features", "label"), "label").limit(count * dim).collect()
    sets = [drawn[k:k + dim] for k in range(0, len(drawn) - dim + 1, dim)]
    return np.array([np.linalg.lstsq(np.array([r.features for r in s]), np.array([r.label for r in s]), rcond=1e-9)[0]
                     for s in sets]).reshape(-1, dim)


def _steps(sums: np.ndarray, dim: int) -> np.ndarray:
    """The two steps to try from every model: by the curvature, and by the weights."""
    out = np.zeros((2, len(sums), dim))
    for k, row in enumerate(sums):
        slope, matrices = row[1:1 + dim], row[1 + dim:].reshape(2, dim, dim)
        for way, matrix in enumerate(matrices):
            size = np.sqrt(np.maximum(np.diag(matrices[1]), 1e-300))
            scaled = matrix / np.outer(size, size)
            if way == 0 and np.linalg.eigvalsh(scaled)[0] <= 1e-9:
                scaled = matrices[1] / np.outer(size, size) / 2  # Not a valley: go twice as far by the weights.
            out[way, k] = -np.linalg.pinv(scaled, 1e-12, hermitian=True) @ (slope / size) / size
    return out


def _joined(models: np.ndarray, sums: np.ndarray, active: np.ndarray, ends: np.ndarray, tolerance: float) -> None:
    """Let active models end (``ends``, in place) where a better one does that they can't be told from.

    That is, if by the better one's weights the loss between them differs by less than ``tolerance``.
    """
    dim = models.shape[1]
    for k in active[np.argsort(-sums[active, 0], kind="stable")]:
        better = np.flatnonzero((ends == np.arange(len(ends))) & (sums[:, 0] <= sums[k, 0]))
        better = better[better != k]
        off = models[better] - models[k]
        apart = np.einsum("ki,kij,kj->k", off, sums[better, 1 + dim + dim * dim:].reshape(-1, dim, dim), off) / 2
        same = better[apart <= tolerance * sums[better, 0]]
        if len(same):
            ends[k] = same[0]


def fit_from_starts(rows: DataFrame, starts: np.ndarray, loss: RowLoss = majority_loss, scans: int = 40,
                    tolerance: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Where each start (a line of ``starts``) ends, and the loss there.

    ``rows`` have ``features`` and ``label``, all finite, or are ``packed``. A start is left alone
    once steps gain less than the share ``tolerance`` even when shortened.
    """
    dim, ends = starts.shape[1], np.arange(len(starts))
    rows = rows if rows.columns == _PACKED else stage(packed(rows), "blocks")
    models, sums = starts.copy(), row_sums(rows, starts, loss)
    share, active = np.ones(len(models)), np.arange(len(models))
    for _ in range(scans):
        if not len(active):
            break
        tried = models[active] + share[active, None] * _steps(sums[active], dim)
        found = row_sums(rows, tried.reshape(-1, dim), loss).reshape(2, len(active), -1)
        best = np.argmin(np.where(np.isfinite(found[..., 0]), found[..., 0], np.inf), axis=0)
        found, tried = found[best, np.arange(len(active))], tried[best, np.arange(len(active))]
        gain = sums[active, 0] - found[:, 0]
        better, enough = gain > 0, gain > tolerance * sums[active, 0]
        models[active[better]], sums[active[better]] = tried[better], found[better]
        share[active] = np.where(enough, 1.0, share[active] / 8)
        _joined(models, sums, active, ends, tolerance)
        active = active[(share[active] > 1e-2) & (ends[active] == active)]
    while (ends[ends] != ends).any():
        ends = ends[ends]
    return models[ends], sums[ends, 0]
