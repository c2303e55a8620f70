"""Summaries of gradient-descent training logs (one row per run and update)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridfit.functions.linalg import is_finite

BLOCK = 100


def dedupe_log(log: DataFrame) -> DataFrame:
    """Rows equal in run_id and iteration are copies; keep one."""
    return log.dropDuplicates(["run_id", "iteration"])


def block_partials(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per (run_id, block): n, finite-loss sum and count, non-finite count, last iteration,
    and per-element theta sums and counts (``ts``, ``tc`` arrays)."""
    with_block = log.withColumn("block", F.expr(f"cast(iteration div {block} as int)"))
    finite = is_finite("loss")
    rows = with_block.groupBy("run_id", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(finite, F.col("loss"))).alias("loss_sum"),
        F.count_if(finite).alias("loss_n"),
        F.count_if(~finite).alias("n_nonfinite"))
    elems = (with_block.select("run_id", "block", F.posexplode("theta").alias("j", "v"))
             .groupBy("run_id", "block", "j")
             .agg(F.sum("v").alias("s"), F.count("v").alias("c")))
    return rows, elems


def summarize_partials(rows: DataFrame, elems: DataFrame) -> DataFrame:
    """Block summaries with the running mean of theta up to each block's end."""
    w = (Window.partitionBy("run_id", "j").orderBy("block")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = elems.select("run_id", "block", "j",
                           (F.sum("s").over(w) / F.sum("c").over(w)).alias("m"))
    theta = (running.groupBy("run_id", "block")
             .agg(F.sort_array(F.collect_list(F.struct("j", "m"))).alias("jm"))
             .select("run_id", "block", F.transform("jm", lambda x: x["m"]).alias("mean_theta")))
    return (rows.join(theta, ["run_id", "block"], "left")
                .select("run_id", "block", "n",
                        (F.col("loss_sum") / F.col("loss_n")).alias("mean_loss"),
                        "n_nonfinite", "mean_theta"))


def summarize_training(log: DataFrame, block: int = BLOCK) -> DataFrame:
    rows, elems = block_partials(dedupe_log(log), block)
    return summarize_partials(rows, elems)


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per run: iterations, best finite loss, final loss and outcome."""
    log = dedupe_log(log)
    finite = is_finite("loss")
    agg = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_iterations"),
        F.max("iteration").alias("last_iteration"),
        F.min(F.when(finite, F.col("loss"))).alias("best_loss"),
        F.max_by("loss", "iteration").alias("final_loss"),
        F.min_by("loss", "iteration").alias("first_loss"),
        F.bool_or(~finite).alias("any_nonfinite"))
    outcome = (F.when(F.col("any_nonfinite")
                      | (F.col("final_loss") > F.lit(1e6) * F.col("first_loss")), "diverged")
                .when(F.col("final_loss") < F.col("first_loss"), "converging")
                .otherwise("stalled"))
    return agg.select("run_id", "n_iterations", "last_iteration", "best_loss", "final_loss",
                      outcome.alias("outcome"))


def loss_rises(log: DataFrame) -> DataFrame:
    """Updates whose finite loss is above the finite loss of the previous iteration."""
    log = dedupe_log(log)
    w = Window.partitionBy("run_id").orderBy("iteration")
    prev = log.withColumn("prev_loss", F.lag("loss").over(w))
    rises = prev.where(is_finite("loss") & is_finite("prev_loss")
                       & (F.col("loss") > F.col("prev_loss")))
    return rises.select("run_id", "iteration", "alpha", "prev_loss", "loss",
                        F.when(F.col("prev_loss") != 0, F.col("loss") / F.col("prev_loss"))
                        .alias("ratio"))
