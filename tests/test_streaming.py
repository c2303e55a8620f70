"""Streams over a folder that receives the table in pieces, with a restart in between."""

import os

import pyarrow.parquet as pq
import pytest

from gridfit.operators import paths as P
from gridfit.operators import training_logs as TL
from gridfit.plans import fitting, mazes, routes
from gridfit.plans.mazes import maze_cells
from gridfit.streaming import jobs as J

from .compare import normalize_rows, spark_rows, _close


def split_table(src, dest, prefix, pieces):
    table = pq.read_table(src)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(dest, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def same(a, b):
    x = normalize_rows(spark_rows(a))
    y = normalize_rows(spark_rows(b.select(*a.columns)))
    assert len(x) == len(y)
    assert all(_close(u, v, 1e-6) for u, v in zip(x, y))


def staged_run(tmp_dir, name, src, run):
    """Land half of the pieces, run, land the rest, run again from the same checkpoint."""
    landing = os.path.join(tmp_dir, "landing")
    hold = os.path.join(tmp_dir, "hold")
    os.makedirs(landing)
    os.makedirs(hold)
    parts = split_table(src, hold, name, 4)
    for p in parts[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    run(landing)
    for p in parts[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    return run(landing)


def forget_last_batch(out, *tables):
    """Leave a stream as a stop in its last batch would: not committed, its output incomplete."""
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    for table in tables:
        folder = os.path.join(out, table, f"batch={last}")
        for name in os.listdir(folder):
            os.remove(os.path.join(folder, name))


def test_verdict_stream_replays_a_damaged_batch(spark, sf0001, tmp_dir):
    cells = maze_cells(spark, sf0001)
    out, src = os.path.join(tmp_dir, "out"), os.path.join(sf0001, "routes.parquet")
    staged_run(tmp_dir, "routes", src, lambda d: J.verdict_stream(spark, d, cells, out))
    forget_last_batch(out, "waypoints", "verdicts")
    final = J.verdict_stream(spark, os.path.join(tmp_dir, "landing"), cells, out)
    same(final, P.validate_paths(spark.read.parquet(src), cells))


def test_loss_stream_restart(spark, sf0001, tmp_dir):
    sets = fitting.read_sets(spark, sf0001)
    final = staged_run(tmp_dir, "points", os.path.join(sf0001, "points.parquet"),
                       lambda d: J.loss_stream(spark, d, sets, os.path.join(tmp_dir, "out")))
    same(final, fitting.model_loss(spark, sf0001).where("grp is null").drop("grp"))


def test_verdict_stream_restart(spark, sf0001, tmp_dir):
    cells = maze_cells(spark, sf0001)
    out = os.path.join(tmp_dir, "out")
    final = staged_run(tmp_dir, "routes", os.path.join(sf0001, "routes.parquet"),
                       lambda d: J.verdict_stream(spark, d, cells, out))
    same(final, P.validate_paths(spark.read.parquet(os.path.join(sf0001, "routes.parquet")), cells))


def test_monitor_stream_restart(spark, sf0001, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    final = staged_run(tmp_dir, "fit_log", os.path.join(sf0001, "fit_log.parquet"),
                       lambda d: J.monitor_stream(spark, d, out))
    same(final, TL.summarize_training(spark.read.parquet(os.path.join(sf0001, "fit_log.parquet"))))


def test_monitor_keeps_every_parameter_of_a_folder_table(spark, tmp_dir):
    rows = [(1, k, 0.1, 1.0, 0.5, [float(j) for j in range(5)], None) for k in range(3)]
    log = spark.createDataFrame(rows, J.FIT_LOG)
    log.repartition(2).write.parquet(f"{tmp_dir}/tables/fit_log.parquet")
    row = J.monitor_stream(spark, f"{tmp_dir}/tables", f"{tmp_dir}/out").first()
    assert [0.0, 1.0, 2.0, 3.0, 4.0] in list(row)


def test_validation_jobs_write_their_tables(spark, sf0001, tmp_dir):
    verdicts = {r.maze_id: r for r in mazes.validate_mazes(spark, sf0001, tmp_dir).collect()}
    good, bad = (spark.read.parquet(f"{tmp_dir}/{x}") for x in ("cells", "quarantine"))
    assert good.count() + bad.count() == maze_cells(spark, sf0001).count()
    assert {r.maze_id for r in good.select("maze_id").distinct().collect()} == {k for k, r in verdicts.items() if r.valid}
    assert {(r.maze_id, r.error) for r in bad.select("maze_id", "error").distinct().collect()} == {
        (k, r.error) for k, r in verdicts.items() if not r.valid}
    same(routes.validate_path_submissions(spark, sf0001, f"{tmp_dir}/paths"),
         spark.read.parquet(f"{tmp_dir}/paths/verdicts"))


@pytest.mark.parametrize("job, table", [
    (J.stream_path_verdicts, "routes"), (J.stream_points_loss, "points"), (J.stream_training_monitor, "fit_log"),
    (J.stream_ingest_maze_files, "maze_files")])
def test_all_files_that_have_arrived_are_one_batch(spark, sf0001, tmp_dir, job, table):
    os.makedirs(f"{tmp_dir}/in/{table}.parquet")
    for name in {"maze_cells", "param_sets"} - {table}:
        os.symlink(f"{sf0001}/{name}.parquet", f"{tmp_dir}/in/{name}.parquet")
    split_table(f"{sf0001}/{table}.parquet", f"{tmp_dir}/in/{table}.parquet", "part", 5)
    same(job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out"), job(spark, sf0001, f"{tmp_dir}/whole"))
    assert [x for x in os.listdir(f"{tmp_dir}/out/_checkpoint/commits") if x.isdigit()] == ["0"]
