"""Model-fitting jobs over the training table (``points``) and other numeric tables.

Every job first keeps the usable rows (``clean_points``). Closed-form fits, step limits and
descent runs share one pattern: one Spark aggregation computes per-group Gram statistics,
then small NumPy routines run on those statistics inside ``mapInPandas`` tasks. Stored
parameter vectors (``param_sets``) and step rules (``step_rules``) are tables of any size,
joined to those statistics.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfit.functions.linalg import all_finite, is_finite
from gridfit.operators import descent as D
from gridfit.operators import regression as R
from gridfit.operators import many_starts, triangular
from gridfit.operators.row_loss import fit_row_loss
from gridfit.session import stage, work_dir
from gridfit.tables import read_table

DIM = 4
#: The constant-step rule of the plain descent jobs.
DEFAULT_RULE = 2
HISTORY = ("iteration int, alpha double, loss double, grad_norm double, theta array<double>")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points").select("row_id", "features", "label",
                                                         "weight", "grp")


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.usable_points(read_points(spark, data_dir), DIM)


def read_rule(spark: SparkSession, data_dir: str, rule_id: int) -> dict:
    """One row of the step-rule table."""
    row = read_table(spark, data_dir, "step_rules").where(F.col("rule_id") == rule_id).first()
    if row is None:
        raise LookupError(f"no step rule {rule_id}")
    return row.asDict()


def read_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parameter_sets(read_table(spark, data_dir, "param_sets"), DIM)


def _alpha_fn(rule: dict):
    return lambda t: D.step_size(rule["rule"], rule["alpha0"], rule.get("decay"),
                                 rule.get("gamma"), rule.get("every"), t)


def _stats_rows(stats: DataFrame, fn, schema: str) -> DataFrame:
    return R._map_stats(stats, fn, schema)


# ------------------------------------------------------------------------- cleaning

def clean_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every row once; usable rows go to ``training``, the rest to ``quarantine``."""
    out = (out_dir or f"{work_dir(spark)}/clean_points").rstrip("/")
    checked = R.clean_points(read_points(spark, data_dir), DIM)
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    result = spark.read.parquet(f"{out}/checked")
    result.where("usable").drop("usable", "reason").write.mode("overwrite").parquet(f"{out}/training")
    result.where("not usable").write.mode("overwrite").parquet(f"{out}/quarantine")
    return result


# ------------------------------------------------------------- evaluating stored sets

def score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_points(usable(spark, data_dir), read_sets(spark, data_dir))


def model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.model_loss(usable(spark, data_dir), read_sets(spark, data_dir), ("grp",), True, DIM,
                        triangular.centre_of(read_points(spark, data_dir), DIM))


def loss_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.loss_gradient(usable(spark, data_dir), read_sets(spark, data_dir), DIM)


def numeric_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.numeric_gradient(usable(spark, data_dir), read_sets(spark, data_dir), 1e-3, DIM)


# ------------------------------------------------------------------ closed-form fits

def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangular.fit_least_squares(usable(spark, data_dir), ("grp",), True, None, DIM,
                                        triangular.centre_of(read_points(spark, data_dir), DIM))


def fit_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = usable(spark, data_dir).where(F.col("weight").isNotNull())
    return triangular.fit_least_squares(rows, ("grp",), True, "weight", DIM,
                                        triangular.centre_of(read_points(spark, data_dir), DIM))


def held_out_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable row: what a fit on the other rows of its group predicts, and how far off that is."""
    return triangular.held_out_errors(usable(spark, data_dir), "grp", DIM,
                                      triangular.centre_of(read_points(spark, data_dir), DIM))


def fit_polynomial(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """theta = [c0, c1, c2] of label ~ c0 + c1 x + c2 x^2 with x the first feature."""
    return R.fit_polynomial(usable(spark, data_dir), F.col("features").getItem(0), degree, "grp")


def fit_smooth_absolute(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit per group that a few wild labels don't bend; writes ``history`` below ``out_dir``."""
    out = (out_dir or f"{work_dir(spark)}/fit_smooth_absolute").rstrip("/")
    return fit_row_loss(usable(spark, data_dir), out, dim=DIM)


def fit_majority_rule(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      row_loss: many_starts.RowLoss = many_starts.majority_loss, drawn: int = 400,
                      kept: int = 24) -> DataFrame:
    """The one linear rule that most usable rows follow, whatever the others do.

    Starts are all stored parameter sets and the ``kept`` best of ``drawn`` models through a few
    rows each. What every start reached is written to ``starts`` below ``out_dir``.
    """
    out = (out_dir or f"{work_dir(spark)}/fit_majority_rule").rstrip("/")
    rows = stage(usable(spark, data_dir).select("features", "label"), "rows")
    n = rows.count()
    sets = read_sets(spark, data_dir).where(all_finite("theta")).orderBy("set_id").collect() if n else []
    found = many_starts.drawn_starts(rows, DIM, drawn)
    rows = stage(many_starts.packed(rows), "blocks")
    if len(found):
        found = found[np.argsort(many_starts.row_sums(rows, found, row_loss, slopes=False)[:, 0], kind="stable")[:kept]]
    starts = np.vstack([np.array([x.theta for x in sets]).reshape(-1, DIM), found])
    models, losses = many_starts.fit_from_starts(rows, starts, row_loss) if len(starts) else (starts, np.empty(0))
    ids = [x.set_id for x in sets] + [None] * len(found)
    reached = [(i, a.tolist(), b.tolist(), float(c)) for i, a, b, c in zip(ids, starts, models, losses, strict=True)]
    spark.createDataFrame(reached, "set_id long, start array<double>, theta array<double>, loss double"
                          ).write.mode("overwrite").parquet(f"{out}/starts")
    return (spark.read.parquet(f"{out}/starts").orderBy("loss").limit(1)
            .select("theta", "loss", F.lit(n).cast("long").alias("n")))


def stable_step_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = R.gram_stats(usable(spark, data_dir), DIM, ("grp",), total=True)
    return R.step_limits(stats, ("grp",), "grp string")


def train_test_loss(spark: SparkSession, data_dir: str, test_mod: int = 5) -> DataFrame:
    """Fit per group on rows with row_id mod 5 <> 0, and take the loss on both splits."""
    rows = usable(spark, data_dir).withColumn(
        "split", F.when(F.pmod("row_id", F.lit(test_mod)) == 0, "test").otherwise("train"))
    found, centre = triangular.triangles(rows, DIM, ("grp", "split"),
                                          centre=triangular.centre_of(read_points(spark, data_dir), DIM))

    def losses(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = {split: triangular.Triangle(x, centre) for split, x in zip(pdf["split"], pdf["triangle"], strict=True)}
        theta = parts["train"].fit() if "train" in parts else None
        out = pdf[["grp", "split"]].copy()
        out["loss"] = [None if theta is None else parts[x].loss(theta) for x in pdf["split"]]
        out["n"] = pdf["n"]
        out["mse"] = out["loss"].astype(float) / out["n"]
        return out

    return found.groupBy("grp").applyInPandas(losses, "grp string, split string, loss double, n bigint, mse double")


# ------------------------------------------------------------------------ descent

def _descent_runs(stats: DataFrame, rule: dict, max_updates: int, grad_tol: float | None,
                  key_schema: str, keys: list[str]) -> DataFrame:
    schema = (f"{key_schema}, theta array<double>, loss double, iterations int, status string, "
              "history array<struct<iteration:int, alpha:double, loss:double, grad_norm:double,"
              " theta:array<double>>>")
    alpha_at = _alpha_fn(rule)
    red = rule["reduction"]

    def fn(st, rec):
        theta, loss, t, status, tr = D.descend(st, np.zeros(st.b.shape[0]), alpha_at, red,
                                               max_updates, grad_tol)
        hist = [{"iteration": i, "alpha": a, "loss": lo, "grad_norm": g, "theta": th}
                for i, a, lo, g, th in zip(tr.iteration, tr.alpha, tr.loss, tr.grad_norm, tr.theta)]
        return [{**{k: rec[k] for k in keys}, "theta": theta.tolist(), "loss": loss,
                 "iterations": t, "status": status, "history": hist}]

    return _stats_rows(stats, fn, schema)


def fit_batch_gd(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 rule_id: int = DEFAULT_RULE, max_updates: int = 500,
                 grad_tol: float = 1e-6) -> DataFrame:
    """Full-batch descent per group from zero; writes ``history`` and ``models``."""
    out = (out_dir or f"{work_dir(spark)}/fit_batch_gd").rstrip("/")
    rule = read_rule(spark, data_dir, rule_id)
    stats = R.gram_stats(usable(spark, data_dir), DIM, ("grp",))
    runs = _descent_runs(stats, rule, max_updates, grad_tol, "grp string", ["grp"])
    runs.write.mode("overwrite").parquet(f"{out}/runs")
    staged = spark.read.parquet(f"{out}/runs")
    (staged.select("grp", F.inline("history")).write.mode("overwrite")
           .parquet(f"{out}/history"))
    staged.drop("history").write.mode("overwrite").parquet(f"{out}/models")
    return spark.read.parquet(f"{out}/models")


def sweep_schedules(spark: SparkSession, data_dir: str, n_rows: int = 100) -> DataFrame:
    """History of one descent per step rule over all usable rows (one shared scan)."""
    rules = read_table(spark, data_dir, "step_rules")
    stats = R.gram_stats(usable(spark, data_dir), DIM, (), total=True)
    # One-element arrays keep absent rule parameters null in pandas.
    pairs = R.with_each(stats, rules.select("rule_id", F.array(F.struct(*rules.columns)).alias("rule")))
    schema = "rule_id bigint, " + HISTORY

    def fn(st, rec):
        tr = D.schedule_history(st, rec["rule"][0], n_rows)
        return [{"rule_id": rec["rule_id"], "iteration": i, "alpha": a, "loss": lo, "grad_norm": g, "theta": th}
                for i, a, lo, g, th in zip(tr.iteration, tr.alpha, tr.loss, tr.grad_norm, tr.theta)]

    return _stats_rows(pairs, fn, schema)


def fit_multistart(spark: SparkSession, data_dir: str, rule_id: int = DEFAULT_RULE,
                   updates: int = 200) -> DataFrame:
    """Descend from every stored start; ``best`` marks the lowest finite final loss."""
    rule = read_rule(spark, data_dir, rule_id)
    stats = R.gram_stats(usable(spark, data_dir), DIM, (), total=True)
    alpha_at = _alpha_fn(rule)
    work_dir(spark)

    def fn(st, rec):
        theta, loss, _, _, _ = D.descend(st, rec["theta"], alpha_at, rule["reduction"], updates)
        return [{"set_id": rec["set_id"], "theta": theta.tolist(), "loss": loss}]

    runs = _stats_rows(R.with_each(stats, read_sets(spark, data_dir)), fn,
                       "set_id bigint, theta array<double>, loss double").checkpoint()
    best = runs.where(is_finite("loss")).agg(F.min(F.struct("loss", "set_id"))["set_id"]).first()[0]
    return runs.withColumn("best", F.col("set_id").eqNullSafe(F.lit(best).cast("bigint")))


def gd_with_line_search(spark: SparkSession, data_dir: str, max_updates: int = 50) -> DataFrame:
    stats = R.gram_stats(usable(spark, data_dir), DIM, ("grp",))

    def fn(st, rec):
        theta, loss, t = D.steepest_descent_exact(st, np.zeros(st.b.shape[0]), max_updates)
        return [{"grp": rec["grp"], "theta": theta.tolist(), "loss": loss, "iterations": t}]

    return _stats_rows(stats, fn, "grp string, theta array<double>, loss double, iterations int")


def _line_search(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    stats = R.gram_stats(usable(spark, data_dir), DIM, (), total=True)
    schemas = {"exact": "set_id bigint, alpha double, loss double",
               "bracket": "set_id bigint, alpha_max double, passes int",
               "bisection": "set_id bigint, alpha double, loss double, passes int",
               "golden": "set_id bigint, alpha double, loss double, passes int"}

    def search(line):
        if method == "exact":
            a = D.exact_alpha(line)
            return {"alpha": a, "loss": line.loss(a)}
        if line.gg == 0 and method != "bracket":
            # Every step leads nowhere from a minimum; the best one is none.
            return {"alpha": 0.0, "loss": line.loss(0.0), "passes": 0}
        hi, passes = D.bracket(line)
        if method == "bracket":
            return {"alpha_max": hi, "passes": passes}
        if hi is None:
            return {"alpha": None, "loss": None, "passes": passes}
        a, evals = (D.bisection if method == "bisection" else D.golden_section)(line, hi)
        return {"alpha": a, "loss": line.loss(a), "passes": passes + evals}

    def fn(st, rec):
        return [{"set_id": rec["set_id"], **search(D.Line(st, rec["theta"]))}]

    return _stats_rows(R.with_each(stats, read_sets(spark, data_dir)), fn, schemas[method])


def line_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _line_search(spark, data_dir, "exact")


def line_search_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    return _line_search(spark, data_dir, "bracket")


def line_search_bisection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _line_search(spark, data_dir, "bisection")


def line_search_golden(spark: SparkSession, data_dir: str) -> DataFrame:
    return _line_search(spark, data_dir, "golden")


# ------------------------------------------------------------------ stochastic descent

#: Rows are dealt to so many small buckets; a mini-batch is a random choice of them.
BATCH_BUCKETS = 1000


def fit_minibatch_gd(spark: SparkSession, data_dir: str, rule_id: int = DEFAULT_RULE,
                     updates: int = 200, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Per-group descent in which every update uses a fresh random share of the rows.

    Rows are dealt to ``BATCH_BUCKETS`` buckets by the hash of their key and one aggregation
    gives the statistics of every bucket. Update t adds up a random ``fraction`` of them, so
    no row is copied, and the batches are reproducible whatever the partitioning.
    """
    rule = read_rule(spark, data_dir, rule_id)
    rows = usable(spark, data_dir).withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(BATCH_BUCKETS)))
    buckets = R.gram_stats(rows, DIM, ("grp", "bucket"))
    per_grp = buckets.groupBy("grp").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "xtx", "xty", "yty"))).alias("buckets"))
    alpha_at = _alpha_fn(rule)
    red = rule["reduction"]

    def descend(rec):
        parts = rec["buckets"]
        flat = np.array([[*b["xtx"], *b["xty"], b["yty"], b["n"]] for b in parts])
        at = np.array([b["bucket"] for b in parts])
        stats = lambda v: D.Stats.from_row(v[:DIM * DIM], v[DIM * DIM:-2], v[-2], v[-1])
        full = stats(flat.sum(axis=0))
        theta, rng = np.zeros(DIM), np.random.default_rng(seed)
        limit = 1e12 * full.loss(theta, red)
        status, done = "max_iter", 0
        for t in range(updates):
            batch = stats(flat[rng.random(BATCH_BUCKETS)[at] < fraction].sum(axis=0))
            if batch.n == 0:
                continue
            with np.errstate(all="ignore"):
                theta = theta - alpha_at(t) * batch.grad(theta, red)
            done += 1
            loss = full.loss(theta, red)
            if not math.isfinite(loss) or loss > limit:
                status = "diverged"
                break
        return {"grp": rec["grp"], "theta": theta.tolist(), "loss": full.loss(theta, red),
                "iterations": done, "status": status}

    columns = ["grp", "theta", "loss", "iterations", "status"]

    def run(batches):
        for pdf in batches:
            yield pd.DataFrame([descend(rec) for rec in pdf.to_dict("records")], columns=columns)

    return per_grp.mapInPandas(run, "grp string, theta array<double>, loss double, iterations int, status string")


#: Rows that one chain of updates walks in an epoch.
SHARD_ROWS = 50_000


def fit_sharded_sgd(spark: SparkSession, data_dir: str, rule_id: int = 1, epochs: int = 5,
                    shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One-row-at-a-time updates inside each shard; shard parameters are averaged,
    weighted by rows, after every epoch.

    Rows are hashed to shards of about ``shard_rows`` and ordered by a second hash, then
    written once to the shared work folder (``checkpoint``), so every epoch rereads the same
    sharded table. Each epoch is one job whose tasks walk their shards in order; Spark
    averages the parameters. The step of epoch e is the rule's step at e.
    """
    rule = read_rule(spark, data_dir, rule_id)
    rows = usable(spark, data_dir)
    stats = R.gram_stats(rows, DIM, (), total=True).first()
    if not stats["n"]:
        return spark.createDataFrame([], "epoch int, alpha double, loss double, theta array<double>")
    full = D.Stats.from_row(stats["xtx"], stats["xty"], stats["yty"], stats["n"])
    shards = -(-stats["n"] // shard_rows)
    work_dir(spark)
    sharded = (rows.select("features", "label",
                           F.pmod(F.xxhash64("row_id"), F.lit(shards)).alias("shard"),
                           F.xxhash64(F.lit("order"), "row_id").alias("order"))
                   .repartition(shards, "shard")
                   .sortWithinPartitions("shard", "order")
                   .checkpoint(eager=True))
    theta = np.zeros(DIM)
    history = []
    for epoch in range(epochs):
        alpha = _alpha_fn(rule)(epoch)

        def walk(batches, start=theta, alpha=alpha):
            ends = {}
            for pdf in batches:
                for shard, x, y in zip(pdf["shard"], pdf["features"], pdf["label"]):
                    at, n = ends.get(shard, (start, 0))
                    ends[shard] = at + 2.0 * alpha * (y - float(at @ x)) * x, n + 1
            yield pd.DataFrame([(n, at.tolist()) for at, n in ends.values()], columns=["n", "theta"])

        ends = sharded.mapInPandas(walk, "n long, theta array<double>")
        theta = np.array(ends.agg(*[F.sum(F.col("n") * F.col("theta")[j]) / F.sum("n") for j in range(DIM)]).first())
        history.append((epoch, alpha, full.loss(theta), theta.tolist()))
    return spark.createDataFrame(history, "epoch int, alpha double, loss double, theta array<double>")


# ------------------------------------------------------------------ other tables

def embeddings_wide_fit(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """Least squares of the label on 64 embedding values plus an intercept (65 features)."""
    emb = read_table(spark, data_dir, "embeddings")
    vals = F.transform("embedding", lambda v: v.cast("double"))
    rows = (emb.where((F.size("embedding") == width) & F.col("label").isNotNull())
               .select(vals.alias("v"), F.col("label").cast("double").alias("label"))
               .where(all_finite("v"))
               .select(F.concat("v", F.array(F.lit(1.0))).alias("features"), "label"))
    return triangular.fit_least_squares(rows, dim=width + 1)


def fit_line(rows: DataFrame, by: tuple[str, ...] = (), weight: str | None = None) -> DataFrame:
    """Straight-line fit of ``label`` on ``x``: keys, slope, intercept, loss, n, status."""
    feats = rows.withColumn("features", F.array(F.col("x").cast("double"), F.lit(1.0)))
    fit = triangular.fit_least_squares(feats, by, weight=weight, dim=2)
    return fit.select(*by, F.col("theta")[0].alias("slope"), F.col("theta")[1].alias("intercept"),
                      "loss", "n", "status")
