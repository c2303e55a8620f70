"""Jobs over submitted paths (``routes``) checked against the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfit.operators import path_cells
from gridfit.operators import paths as P
from gridfit.operators import validate as V
from gridfit.plans.mazes import maze_cells
from gridfit.session import work_dir
from gridfit.tables import read_table


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes").select(
        "maze_id", "path_id", "step", "cell_idx", "submitted_at")


def resolve_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = P.resolve_paths(read_routes(spark, data_dir), maze_cells(spark, data_dir))
    return resolved.drop("submitted_at")


def check_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = P.resolve_paths(read_routes(spark, data_dir), maze_cells(spark, data_dir))
    return P.check_corridors(resolved).select("path_id", "step", "cell_idx", "aligned")


def validate_path_submissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A verdict per submitted path, also written to ``verdicts`` below ``out_dir``."""
    path = f"{(out_dir or f'{work_dir(spark)}/validate_path_submissions').rstrip('/')}/verdicts"
    verdicts = P.validate_paths(read_routes(spark, data_dir), maze_cells(spark, data_dir))
    verdicts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def path_summary_by_maze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted maze_id: paths passing and failing, mean waypoints of passing paths."""
    cells = maze_cells(spark, data_dir)
    verdicts = P.validate_paths(read_routes(spark, data_dir), cells)
    per_maze = verdicts.groupBy("maze_id").agg(
        F.count(F.lit(1)).alias("n_paths"),
        F.count_if("valid").alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.avg(F.when(F.col("valid"), F.col("n_waypoints"))).alias("mean_waypoints"))
    mazes = V.validate_mazes(cells).select("maze_id", F.col("valid").alias("maze_valid"))
    return per_maze.join(mazes, "maze_id", "left")


def path_errors_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths per UTC day of their first waypoint's arrival and outcome."""
    resolved = P.resolve_paths(read_routes(spark, data_dir), maze_cells(spark, data_dir))
    verdicts = P.path_verdicts(resolved)
    return (verdicts.select(F.to_date("first_seen").alias("day"),
                            F.coalesce("error", F.lit("VALID")).alias("outcome"))
                    .groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("n_paths")))


def path_wall_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted path: how many of its moves are straight, and how many go through walls."""
    return path_cells.wall_crossings(read_routes(spark, data_dir), maze_cells(spark, data_dir))


def cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many valid paths run over each cell of the valid mazes."""
    routes, cells = read_routes(spark, data_dir), maze_cells(spark, data_dir)
    valid = P.validate_paths(routes, cells).where("valid").select("path_id", "maze_id")
    mazes = V.validate_mazes(cells).where("valid").select("maze_id")
    return path_cells.cell_traffic(routes.join(valid.join(mazes, "maze_id"), ["path_id", "maze_id"], "left_semi"), cells)


def copied_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid paths that take exactly the same way as another one, with the first of their group."""
    return path_cells.copied_paths(read_routes(spark, data_dir), maze_cells(spark, data_dir))
