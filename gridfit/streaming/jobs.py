"""Structured Streaming versions of the ingest, verdict and monitoring jobs.

Each job reads its source folder as a file stream with a fixed schema and keeps its progress
in a checkpoint folder, so a stopped query resumes where it left off. Two patterns are used:

* **Versions** (file ingest, path verdicts): every micro-batch writes its rows to a folder of
  its own, ``<table>/batch=<id>``, and reads only those of earlier batches. A batch that is
  replayed after a failure writes its folder again, so whatever the failure left there
  is replaced. Readers pick the current version of each key.
* **Streaming aggregation** (loss monitor, training monitor): ``dropDuplicates`` and a
  grouped aggregate keep their state in the checkpoint; each trigger rewrites the small
  result table from the complete aggregate.

With ``trigger(availableNow=True)`` a job processes what has arrived and stops; the final
tables equal the batch jobs over the same rows. The jobs over a whole folder of tables take all
files that have arrived as one batch, so their cost follows the rows and not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfit.functions.linalg import is_finite
from gridfit.operators import paths as P
from gridfit.operators import regression as R
from gridfit.operators import training_logs as TL
from gridfit.schemas import FIT_LOG, MAZE_FILES, POINTS, ROUTES
from gridfit.session import work_dir
from gridfit.sources import maze_files as MF

FILE_KEYS = ["maze_id", "modified_at"]
#: Streams remember every key they have seen; these settings keep that on disk, not in the heap.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def default_out(spark: SparkSession, job: str, source_dir: str) -> str:
    """A folder for ``job``'s tables and checkpoint, one per source folder, so a rerun on
    the same source resumes and another source never picks up a foreign checkpoint."""
    import hashlib

    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{job}/{tag}"


def _write_batch(frame: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write ``frame`` as one batch of ``table`` and read it back."""
    path = f"{table}/batch={batch_id}"
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _start(stream_df: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append",
           available_now: bool = True):
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    conf = stream_df.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        conf.set(key, value)
    try:
        query = writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    if available_now:
        query.awaitTermination()
    return query


def _file_stream(spark: SparkSession, source_dir: str, schema, pattern: str,
                 max_files: int | None) -> DataFrame:
    """A stream of a table's files: each may lie in the folder itself or in a folder of parts."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


# -------------------------------------------------------------------- maze file ingest

REPORT_COLS = ["maze_id", "modified_at", "valid", "error", "n_cells", "width", "height"]


def ingest_stream(spark: SparkSession, source_dir: str, out: str,
                  pattern: str = "maze_files*.parquet", max_files: int | None = 1) -> DataFrame:
    """Ingest maze files as they land in ``source_dir``; tables below ``out``.

    Each batch adds its file versions to ``versions``, their cells to ``cells`` and the
    rejected ones to ``quarantine``. Returns one row per maze_id for its newest version;
    ``current_cells`` and ``current_rejects`` give the matching rows of the other tables. A
    file older than the newest version of its maze, or listed again, changes nothing there.
    """
    def batch(files: DataFrame, batch_id: int) -> None:
        files = MF.header_fields(MF.distinct_files(files))
        cells = _write_batch(MF.decode_cells(files, FILE_KEYS), f"{out}/cells", batch_id)
        outcomes = MF.outcomes_from(files.select(*FILE_KEYS, "length", "error"), cells, FILE_KEYS)
        versions = _write_batch(outcomes.select(*REPORT_COLS), f"{out}/versions", batch_id)
        _write_batch(versions.where("not valid").select(*FILE_KEYS, "error"), f"{out}/quarantine", batch_id)

    stream = _file_stream(spark, source_dir, MAZE_FILES, pattern, max_files)
    _start(stream, batch, f"{out}/_checkpoint")
    return _newest_versions(spark, out).select(*REPORT_COLS)


def _newest_versions(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of each maze, from the first batch that delivered it."""
    versions = spark.read.parquet(f"{out}/versions").where("modified_at is not null")
    order = F.struct("modified_at", -F.col("batch"))
    return versions.groupBy("maze_id").agg(F.max_by(F.struct(*versions.columns), order).alias("v")).select("v.*")


def current_cells(spark: SparkSession, out: str) -> DataFrame:
    """Cells of the mazes whose newest version is valid."""
    valid = _newest_versions(spark, out).where("valid").select(*FILE_KEYS, "batch")
    return spark.read.parquet(f"{out}/cells").join(valid, [*FILE_KEYS, "batch"], "left_semi").drop("batch")


def current_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The mazes whose newest version is invalid, with its error."""
    newest = _newest_versions(spark, out).select(*FILE_KEYS, "batch")
    return spark.read.parquet(f"{out}/quarantine").join(newest, [*FILE_KEYS, "batch"], "left_semi").drop("batch")


def stream_ingest_maze_files(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Stream the maze file table of ``data_dir`` through the ingest."""
    out = (out_dir or default_out(spark, "stream_ingest_maze_files", data_dir)).rstrip("/")
    return ingest_stream(spark, data_dir, out, "maze_files*.parquet", max_files=None)


# ------------------------------------------------------------------- path verdicts

VERDICT_COLS = ["path_id", "maze_id", "n_waypoints", "valid", "error"]


def verdict_stream(spark: SparkSession, source_dir: str, cells: DataFrame, out: str,
                   pattern: str = "routes*.parquet", max_files: int | None = 1) -> DataFrame:
    """Keep per-path verdicts current while waypoints arrive, late ones included.

    Every micro-batch adds its waypoints to ``waypoints`` and judges the paths it touched by
    all their waypoints so far. The verdict of a path's last batch in ``verdicts`` counts.
    """
    waypoints, verdicts = f"{out}/waypoints", f"{out}/verdicts"

    def batch(rows: DataFrame, batch_id: int) -> None:
        mine = _write_batch(rows.select(*ROUTES.names), waypoints, batch_id)
        earlier = spark.read.parquet(waypoints).where(F.col("batch") < batch_id).drop("batch")
        # Null path ids make up a path too.
        touched = mine.select(F.col("path_id").alias("touched")).distinct()
        known = earlier.join(touched, F.col("path_id").eqNullSafe(F.col("touched")), "left_semi")
        _write_batch(P.validate_paths(known.unionByName(mine), cells).select(*VERDICT_COLS), verdicts, batch_id)

    stream = _file_stream(spark, source_dir, ROUTES, pattern, max_files)
    _start(stream, batch, f"{out}/_checkpoint")
    current = spark.read.parquet(verdicts).groupBy("path_id").agg(
        F.max_by(F.struct(*VERDICT_COLS[1:]), "batch").alias("v"))
    return current.select("path_id", "v.*")


def stream_path_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from gridfit.plans.mazes import maze_cells

    out = (out_dir or default_out(spark, "stream_path_verdicts", data_dir)).rstrip("/")
    return verdict_stream(spark, data_dir, maze_cells(spark, data_dir), out, "routes*.parquet", max_files=None)


# -------------------------------------------------------------- running model loss

def loss_stream(spark: SparkSession, source_dir: str, sets: DataFrame, out: str,
                pattern: str = "points*.parquet", max_files: int | None = 1, dim: int = 4) -> DataFrame:
    """Running loss of every stored parameter vector over the usable rows seen so far.

    A row_id seen again is dropped by streaming deduplication (state in the checkpoint). The
    stream keeps the statistics of all rows, from which each trigger derives every loss.
    """
    agg = R.loss_stats(R.usable_points(_file_stream(spark, source_dir, POINTS, pattern, max_files), dim), dim, (), True)
    result = f"{out}/loss"

    def batch(df: DataFrame, batch_id: int) -> None:
        losses = R.loss_from_stats(df, sets, (), dim)
        losses.select("set_id", "loss", "weighted_loss", "n").write.mode("overwrite").parquet(result)

    _start(agg, batch, f"{out}/_checkpoint", "complete")
    return spark.read.parquet(result)


def stream_points_loss(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from gridfit.tables import read_table

    out = (out_dir or default_out(spark, "stream_points_loss", data_dir)).rstrip("/")
    sets = R.parameter_sets(read_table(spark, data_dir, "param_sets"))
    return loss_stream(spark, data_dir, sets, out, "points*.parquet", max_files=None)


# -------------------------------------------------------------- training monitor

def monitor_stream(spark: SparkSession, source_dir: str, out: str,
                   block: int = TL.BLOCK, pattern: str = "fit_log*.parquet",
                   max_files: int | None = 1) -> DataFrame:
    """Block summaries of training logs, kept current as log rows arrive.

    The stream keeps per-(run, block) sums in its state; each trigger turns the complete
    aggregate into block means and running parameter means and rewrites ``summary``.
    """
    log = _file_stream(spark, source_dir, FIT_LOG, pattern, max_files)
    log = log.dropDuplicates(["run_id", "iteration"])
    # One part per row for the loss, at index -1, and one per parameter.
    loss = F.array(F.struct(F.lit(-1).alias("j"), F.col("loss").alias("value")))
    theta = F.transform(F.coalesce("theta", F.array().cast("array<double>")),
                        lambda value, j: F.struct(j.alias("j"), value.alias("value")))
    finite = is_finite("value")
    agg = (log.withColumn("block", F.expr(f"cast(iteration div {block} as int)"))
              .select("run_id", "block", F.inline(F.concat(loss, theta)))
              .groupBy("run_id", "block", "j")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"), F.count("value").alias("c"),
                   F.sum(F.when(finite, F.col("value"))).alias("loss_sum"),
                   F.count_if(finite).alias("loss_n"), F.count_if(~finite).alias("n_nonfinite")))
    result = f"{out}/summary"

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.where("j = -1").select("run_id", "block", "n", "loss_sum", "loss_n", "n_nonfinite")
        elems = df.where("j >= 0 and c > 0").select("run_id", "block", "j", "s", "c")
        TL.summarize_partials(rows, elems).write.mode("overwrite").parquet(result)

    _start(agg, batch, f"{out}/_checkpoint", "complete")
    return spark.read.parquet(result)


def stream_training_monitor(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    out = (out_dir or default_out(spark, "stream_training_monitor", data_dir)).rstrip("/")
    return monitor_stream(spark, data_dir, out, pattern="fit_log*.parquet", max_files=None)
