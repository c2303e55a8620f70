"""Fitting linear models under any loss that is a sum over rows.

Such a loss has no small set of statistics, so every update reads the rows, twice: once for
the gradient, by differences of the loss itself, and once for the losses at a range of step
sizes, of which the best one is taken. The gradient is turned by the inverse of ``A'A``, which
makes up for features of different size. Rows stay in Spark, and so do the models, one row
per group. Every update is written to ``out``: it is the history and cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfit.functions.linalg import feature
from gridfit.operators.regression import _map_stats, gram_stats

#: Step sizes tried in every update; 0 keeps the model as it is.
STEPS = (0.0, *(2.0 ** k for k in range(-6, 13)))


def smooth_absolute(label: Column, prediction: Column) -> Column:
    """Close to the absolute error where that is large, but smooth everywhere."""
    r = label - prediction
    return F.sqrt(1 + r * r) - 1


def _start(rows: DataFrame, by: str, dim: int) -> DataFrame:
    """Least-squares parameters and the inverse of ``A'A`` per group."""
    def fn(st, rec):
        size = np.sqrt(np.where(np.diag(st.G) > 0, np.diag(st.G), 1.0))
        inverse = np.linalg.pinv(st.G / np.outer(size, size), 1e-12) / np.outer(size, size)
        return [{by: rec[by], "theta": (inverse @ st.b).tolist(), "inverse": inverse.ravel().tolist()}]

    key = rows.schema[by].dataType.simpleString()
    return _map_stats(gram_stats(rows, dim, (by,)), fn, f"{by} {key}, theta array<double>, inverse array<double>")


def fit_row_loss(points: DataFrame, out: str, row_loss: Callable[[Column, Column], Column] = smooth_absolute,
                 by: str = "grp", dim: int = 4, updates: int = 50, tolerance: float = 1e-6,
                 h: float = 1e-4) -> DataFrame:
    """``theta``, ``loss`` and ``n`` per group for the lowest sum of ``row_loss``.

    ``row_loss`` maps the columns label and prediction to the loss of a row; it should be
    convex. Ends when an update lowers no group's loss by more than the share ``tolerance``.
    ``history`` below ``out`` has step size and loss per group and update.
    """
    spark = points.sparkSession
    points.select(by, "features", "label").write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    x = [feature(j) for j in range(dim)]
    prediction = sum((F.col("theta")[j] * x[j] for j in range(dim)), F.lit(0.0))

    def per_model(models: DataFrame, sums: list[Column]) -> DataFrame:
        """``sums`` over the rows of each model's group; null is a group like others."""
        models = models.withColumnRenamed(by, "_by")
        joined = rows.join(models, F.col(by).eqNullSafe(F.col("_by"))).drop("_by")
        return joined.groupBy(by, *[c for c in models.columns if c != "_by"]).agg(*sums)

    slopes = [F.sum((row_loss(F.col("label"), prediction + h * x[j])
                     - row_loss(F.col("label"), prediction - h * x[j])) / (2 * h)).alias(f"g{j}") for j in range(dim)]
    direction = F.array(*[-sum((F.col("inverse")[j * dim + i] * F.col(f"g{i}") for i in range(dim)), F.lit(0.0))
                          for j in range(dim)])
    along = sum((F.col("direction")[j] * x[j] for j in range(dim)), F.lit(0.0))
    losses = [F.sum(row_loss(F.col("label"), prediction + step * along)).alias(f"loss{k}")
              for k, step in enumerate(STEPS)]
    best = F.array_min(F.array(*[F.struct(F.col(f"loss{k}").alias("loss"), F.lit(step).alias("step"))
                                 for k, step in enumerate(STEPS)]))
    moved = F.array(*[F.col("theta")[j] + F.col("best.step") * F.col("direction")[j] for j in range(dim)])

    models, paths = _start(rows, by, dim), []
    for update in range(updates):
        turned = per_model(models, slopes).select(by, "theta", "inverse", direction.alias("direction"))
        tried = per_model(turned, [F.count("*").alias("n"), *losses]).withColumn("best", best)
        paths.append(f"{out}/updates/update={update}")
        tried.select(by, moved.alias("theta"), "inverse", "n", F.col("best.step").alias("step"),
                     F.col("best.loss").alias("loss"), F.col("loss0").alias("before")
                     ).write.mode("overwrite").parquet(paths[-1])
        done = spark.read.parquet(paths[-1])
        models = done.select(by, "theta", "inverse")
        if not done.where(F.col("before") - F.col("loss") > tolerance * F.col("before")).take(1):
            break
    history = spark.read.option("basePath", f"{out}/updates").parquet(*paths)
    history.select(by, "update", "step", "loss").write.mode("overwrite").parquet(f"{out}/history")
    return done.select(by, "theta", "loss", "n")
