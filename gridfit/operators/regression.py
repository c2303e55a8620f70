"""Linear least squares on tables: cleaning, sufficient statistics, closed-form fits and
per-row evaluation of stored parameter vectors.

Closed-form fits are in ``triangular``. Descent methods work on ``A'A``, which is one aggregation
over the table whatever the row count: narrow feature vectors sum unrolled products (one
codegen'd aggregate), wide ones build a partial Gram matrix per partition with NumPy and
sum the partials. The per-group solves then run in ``mapInPandas`` over the small
statistics table, one row per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridfit.functions.linalg import all_finite, feature, is_finite
from gridfit.operators.descent import Stats, largest_eigenvalue, solve
from gridfit.operators.triangular import centre_of

#: Above this many features the Gram matrix is built per partition with NumPy.
UNROLL_LIMIT = 16

def clean_points(points: DataFrame, dim: int = 4) -> DataFrame:
    """One row per row_id with ``usable`` and the first failing ``reason``.

    A row is usable when it has exactly ``dim`` finite features and a finite label.
    Reasons in check order: NULL_FEATURES, BAD_ARITY, NON_FINITE_FEATURE, NULL_LABEL,
    NON_FINITE_LABEL. Weights and outlier labels are kept as given.
    """
    rows = points.dropDuplicates(["row_id"])
    f, y = F.col("features"), F.col("label")
    reason = (F.when(f.isNull(), F.lit("NULL_FEATURES"))
               .when(F.size(f) != dim, F.lit("BAD_ARITY"))
               .when(~all_finite(f), F.lit("NON_FINITE_FEATURE"))
               .when(y.isNull(), F.lit("NULL_LABEL"))
               .when(~is_finite(y), F.lit("NON_FINITE_LABEL")))
    return (rows.withColumn("reason", reason)
                .withColumn("usable", F.col("reason").isNull())
                .select("row_id", "features", "label", "weight", "grp", "usable", "reason"))


def usable_points(points: DataFrame, dim: int = 4) -> DataFrame:
    return clean_points(points, dim).where("usable").drop("usable", "reason")


# ---------------------------------------------------------------- sufficient statistics

def _product_sums(dim: int, w: Column, features: str, label: str, prefix: str = "") -> list[Column]:
    """Sums of ``w`` times the products of features and label, each pair once."""
    x = [feature(j, features) for j in range(dim)]
    y = F.col(label)
    return [*[F.sum(w * x[i] * x[j]).alias(f"{prefix}g_{i}_{j}") for i in range(dim) for j in range(i, dim)],
            *[F.sum(w * x[i] * y).alias(f"{prefix}b_{i}") for i in range(dim)],
            F.sum(w * y * y).alias(f"{prefix}yty")]


def _stat_columns(dim: int, prefix: str = "") -> list[Column]:
    """``xtx``, ``xty`` and ``yty`` from the columns of ``_product_sums``."""
    g = lambda i, j: F.col(f"{prefix}g_{min(i, j)}_{max(i, j)}")
    return [F.array(*[g(i, j) for i in range(dim) for j in range(dim)]).alias(f"{prefix}xtx"),
            F.array(*[F.col(f"{prefix}b_{i}") for i in range(dim)]).alias(f"{prefix}xty"),
            F.col(f"{prefix}yty").cast("double").alias(f"{prefix}yty")]


def _aggregate(df: DataFrame, by: Sequence[str], total: bool, aggs: list[Column]) -> DataFrame:
    """``aggs`` per group; with ``total`` also for all rows, marked by ``is_total``."""
    if total and by:
        grouped = df.rollup(*by).agg(*aggs, F.grouping_id().alias("_gid"))
        return grouped.withColumn("is_total", F.col("_gid") != 0).drop("_gid")
    if total:
        return df.agg(*aggs).withColumn("is_total", F.lit(True))
    return df.groupBy(*by).agg(*aggs).withColumn("is_total", F.lit(False))


def gram_stats(df: DataFrame, dim: int, by: Sequence[str] = (), weight: str | None = None,
               total: bool = False, features: str = "features", label: str = "label") -> DataFrame:
    """Per group: ``n``, ``xtx`` (d*d, row-major), ``xty`` (d) and ``yty``.

    With ``weight``, every product is multiplied by that column. With ``total``, an extra
    row for all groups together has null group columns and ``is_total = true`` (computed in
    the same scan through grouping sets).
    """
    if dim > UNROLL_LIMIT:
        return _gram_stats_wide(df, dim, by, weight, total, features, label)
    w = F.col(weight) if weight else F.lit(1.0)
    grouped = _aggregate(df, by, total, [F.count(F.lit(1)).alias("n"), *_product_sums(dim, w, features, label)])
    return grouped.select(*by, "is_total", "n", *_stat_columns(dim))


def loss_stats(df: DataFrame, dim: int, by: Sequence[str] = (), total: bool = False) -> DataFrame:
    """Statistics of ``gram_stats`` without weights and, prefixed ``w_``, with ``weight``."""
    grouped = _aggregate(df, by, total, [
        F.count(F.lit(1)).alias("n"), *_product_sums(dim, F.lit(1.0), "features", "label"),
        *_product_sums(dim, F.col("weight"), "features", "label", "w_")])
    return grouped.select(*by, "is_total", "n", *_stat_columns(dim), *_stat_columns(dim, "w_"))


def _gram_stats_wide(df, dim, by, weight, total, features, label):
    """Wide features: each partition sums its rows' outer products with NumPy, per group;
    Spark then adds the per-partition partials element by element (the row count rides
    along as the last element)."""
    by = list(by)
    cols = by + [features, label] + ([weight] if weight else [])
    key_fields = [f for f in df.schema.fields if f.name in by]
    part_schema = T.StructType(key_fields + [T.StructField("acc", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            if not len(pdf):
                continue
            X = np.stack(pdf[features].to_numpy()).astype(float)
            y = pdf[label].to_numpy(dtype=float)
            w = pdf[weight].to_numpy(dtype=float) if weight else np.ones(len(pdf))
            if by:
                groups = pdf.groupby(by, dropna=False, sort=False).indices
            else:
                groups = {(): np.arange(len(pdf))}
            for k, idx in groups.items():
                k = k if isinstance(k, tuple) else (k,)
                Xi, yi, wi = X[idx], y[idx], w[idx]
                Xw = Xi * wi[:, None]
                vec = np.concatenate([(Xw.T @ Xi).ravel(), Xw.T @ yi,
                                      [float(wi @ (yi * yi)), float(len(idx))]])
                acc[k] = acc[k] + vec if k in acc else vec
        if acc:
            rows = [list(k) + [v.tolist()] for k, v in acc.items()]
            yield pd.DataFrame(rows, columns=by + ["acc"])

    parts = df.select(*cols).mapInPandas(partial, part_schema)
    long = parts.select(*by, F.posexplode("acc").alias("k", "v"))
    levels = ([(by, False)] if by else []) + ([([], True)] if total or not by else [])
    out = None
    for keys, is_total in levels:
        sums = (long.groupBy(*keys, "k").agg(F.sum("v").alias("v"))
                    .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("k", "v"))).alias("kv")))
        vals = F.transform("kv", lambda s: s["v"])
        nd = dim * dim + dim
        level = sums.select(
            *[F.col(c) for c in keys], *[F.lit(None).cast(f.dataType).alias(f.name)
                                          for f in key_fields if f.name not in keys],
            F.lit(is_total).alias("is_total"),
            F.element_at(vals, nd + 2).cast("bigint").alias("n"),
            F.slice(vals, 1, dim * dim).alias("xtx"),
            F.slice(vals, dim * dim + 1, dim).alias("xty"),
            F.element_at(vals, nd + 1).alias("yty"))
        level = level.select(*by, "is_total", "n", "xtx", "xty", "yty")
        out = level if out is None else out.unionByName(level)
    return out


# ------------------------------------------------------------------- closed-form fits

def _map_stats(stats: DataFrame, fn: Callable[[Stats, dict], list[dict]], schema: str) -> DataFrame:
    """Run ``fn`` on every statistics row in ``mapInPandas``; ``fn`` returns output rows."""
    out_schema = stats.sparkSession.createDataFrame([], schema).schema
    names = [f.name for f in out_schema.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                st = Stats.from_row(rec["xtx"], rec["xty"], rec["yty"], rec["n"])
                rows.extend(fn(st, rec))
            yield pd.DataFrame(rows, columns=names)

    return stats.mapInPandas(run, out_schema)


def _keys_of(rec: dict, by: Sequence[str]) -> dict:
    return {k: (None if rec.get("is_total") else rec[k]) for k in by}


def polynomial_features(df: DataFrame, x: Column, degree: int) -> DataFrame:
    """Replace ``features`` with ``[1, x, x^2, ..., x^degree]``."""
    return df.withColumn("features", F.array(*[F.pow(x, F.lit(k)) if k else F.lit(1.0)
                                              for k in range(degree + 1)]))


def fit_polynomial(df: DataFrame, x: Column, degree: int, by: str) -> DataFrame:
    """Coefficients of ``label ~ c0 + c1 x + ...`` per value of ``by``, lowest power first.

    Powers of values far from 0, such as years, are nearly parallel. Each group is therefore
    fitted on its own range of ``x`` moved to -1 .. 1, and the result converted back.
    """
    rows = df.select(by, "label", x.alias("x"))
    ends = rows.groupBy(by).agg(F.min("x").alias("low"), F.max("x").alias("high"))
    # Null groups are groups too; a plain join would lose them.
    ends = ends.withColumnRenamed(by, "_by")
    rows = rows.join(ends, F.col(by).eqNullSafe(F.col("_by")))
    middle, half = (F.col("low") + F.col("high")) / 2, (F.col("high") - F.col("low")) / 2
    moved = F.when(half > 0, (F.col("x") - middle) / half).otherwise(0.0)
    stats = gram_stats(polynomial_features(rows, moved, degree), degree + 1, (by, "low", "high"))

    def fn(st: Stats, rec: dict) -> list[dict]:
        theta, status = solve(st)
        row = {by: rec[by], "theta": None, "loss": None, "n": int(rec["n"]), "status": status}
        if theta is not None:
            back = np.polynomial.Polynomial(theta, domain=[rec["low"], rec["high"]]).convert().coef
            row["theta"] = [*back.tolist(), *[0.0] * (degree + 1 - len(back))]
            row["loss"] = max(float(st.c - theta @ st.b), 0.0)
        return [row]

    key = df.schema[by].dataType.simpleString()
    return _map_stats(stats, fn, f"{by} {key}, theta array<double>, loss double, n bigint, status string")


def step_limits(stats: DataFrame, by: Sequence[str], key_schema: str) -> DataFrame:
    """Largest eigenvalue of A'A and the constant-step stability limit 1 / lambda_max."""
    schema = ", ".join(filter(None, [key_schema, "lambda_max double, alpha_limit double, n bigint"]))

    def fn(st: Stats, rec: dict):
        lam = largest_eigenvalue(st)
        return [{**_keys_of(rec, by), "lambda_max": lam,
                 "alpha_limit": 1.0 / lam if lam > 0 else None, "n": int(rec["n"])}]

    return _map_stats(stats, fn, schema)


# ------------------------------------------------------- evaluating stored parameters

#: Slots that pair a table with parameter sets; each slot can be a task of its own.
SLOTS = 32


def parameter_sets(sets: DataFrame, dim: int = 4) -> DataFrame:
    """``set_id`` and ``theta`` of the parameter vectors with exactly ``dim`` values."""
    return sets.where(F.size("theta") == dim).select(F.col("set_id").cast("bigint").alias("set_id"), "theta")


def with_each(rows: DataFrame, sets: DataFrame, *key: str) -> DataFrame:
    """Every row of ``rows`` with every row of ``sets``, both of any size.

    The result is a product by definition. Rows take one of ``SLOTS`` slots by the hash of
    their ``key`` and every set stands in each slot, so this is a join on the slot: Spark
    broadcasts a small table of sets by itself and spreads a large one over tasks.
    """
    slot = F.pmod(F.xxhash64(*key), F.lit(SLOTS)) if key else F.lit(0).cast("bigint")
    slots = F.sequence(F.lit(0).cast("bigint"), F.lit(SLOTS - 1 if key else 0).cast("bigint"))
    return (rows.withColumn("_slot", slot)
                .join(sets.withColumn("_slot", F.explode(slots)), "_slot").drop("_slot"))


def _dot(theta: list[Column]) -> Column:
    return sum((t * feature(j) for j, t in enumerate(theta)), F.lit(0.0))


def _theta(dim: int) -> list[Column]:
    return [F.col("theta").getItem(j) for j in range(dim)]


def score_points(points: DataFrame, sets: DataFrame, dim: int = 4) -> DataFrame:
    """One row per (row_id, set_id): prediction and residual."""
    scored = with_each(points.select("row_id", "label", "features"), sets, "row_id")
    return (scored.select("row_id", "set_id", "label", _dot(_theta(dim)).alias("prediction"))
                  .select("row_id", "set_id", "prediction", (F.col("label") - F.col("prediction")).alias("residual")))


def _half_gradient(dim: int, j: int, prefix: str = "") -> Column:
    """Element ``j`` of ``A'A theta - A'b``."""
    products = [t * F.col(f"{prefix}xtx").getItem(j * dim + i) for i, t in enumerate(_theta(dim))]
    return sum(products[1:], products[0]) - F.col(f"{prefix}xty").getItem(j)


def _loss(dim: int, prefix: str = "") -> Column:
    """Sum of squared residuals from the statistics, clipped at 0 against rounding."""
    value = F.col(f"{prefix}yty")
    for j, t in enumerate(_theta(dim)):
        value = value + t * (_half_gradient(dim, j, prefix) - F.col(f"{prefix}xty").getItem(j))
    return F.when(value < 0, 0.0).otherwise(value)


def loss_from_stats(stats: DataFrame, sets: DataFrame, by: Sequence[str] = (), dim: int = 4) -> DataFrame:
    """Losses of every parameter set for each row of ``loss_stats``."""
    return with_each(stats, sets, *by).select(
        "set_id", *by, _loss(dim).alias("loss"), _loss(dim, "w_").alias("weighted_loss"), "n")


def model_loss(points: DataFrame, sets: DataFrame, by: Sequence[str] = ("grp",),
               total: bool = True, dim: int = 4, centre: Sequence[float] | None = None) -> DataFrame:
    """Sum of squared residuals per set and group, unweighted and weighted.

    The table is read once for its statistics, whatever the number of sets. They are taken
    around ``centre`` (see ``triangular.centre_of``), so that small residuals of large values
    keep their digits. Sets are moved along, which leaves residuals as they are.
    """
    *shift, _, of_label = map(F.lit, centre or centre_of(points, dim))
    last = feature(dim - 1)
    moved = F.array(*[feature(j) - last * c for j, c in enumerate(shift)], last)
    points = points.withColumn("label", F.col("label") - last * of_label).withColumn("features", moved)
    theta = _theta(dim)
    offset = sum((t * c for t, c in zip(theta, shift, strict=False)), theta[-1]) - of_label
    sets = sets.withColumn("theta", F.array(*theta[:-1], offset))
    return loss_from_stats(loss_stats(points, dim, by, total), sets, by, dim)


def _by_dimension(frame: DataFrame, values: list[Column]) -> DataFrame:
    dims = F.array(*[F.struct(F.lit(j).alias("dim"), v.alias("gradient")) for j, v in enumerate(values)])
    return frame.select("set_id", F.inline(dims))


def loss_gradient(points: DataFrame, sets: DataFrame, dim: int = 4) -> DataFrame:
    """``-2 sum r x_j`` per set and dimension over all rows, from their statistics."""
    pairs = with_each(gram_stats(points, dim, (), total=True), sets)
    return _by_dimension(pairs, [2.0 * _half_gradient(dim, j) for j in range(dim)])


def squared_error(label: Column, prediction: Column) -> Column:
    r = label - prediction
    return r * r


def numeric_gradient(points: DataFrame, sets: DataFrame, h: float = 1e-3, dim: int = 4,
                     row_loss: Callable[[Column, Column], Column] = squared_error) -> DataFrame:
    """Forward differences ``(L(theta + h e_j) - L(theta)) / h`` of any row loss.

    A row loss need not follow from statistics, so every row meets every set; the
    differences are summed before they are shuffled.
    """
    theta, label = _theta(dim), F.col("label")
    base = row_loss(label, _dot(theta))
    # Per-row differences keep the digits a difference of two table sums would lose.
    moved = [row_loss(label, _dot([t + h if i == j else t for i, t in enumerate(theta)])) - base for j in range(dim)]
    sums = (with_each(points.select("row_id", "label", "features"), sets, "row_id")
            .groupBy("set_id").agg(*[F.sum(m).alias(f"d{j}") for j, m in enumerate(moved)]))
    return _by_dimension(sums, [F.col(f"d{j}") / F.lit(h) for j in range(dim)])
