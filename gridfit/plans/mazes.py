"""Jobs over the cell table (``maze_cells``) of a data folder.

Each function takes ``(spark, data_dir)``, reads what it needs from the folder and returns a
DataFrame; nothing is collected. Reference SQL for many of them lives in ``plans/sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfit.functions import cells as C
from gridfit.operators import cells as ops
from gridfit.operators import layouts, search
from gridfit.operators import validate as V
from gridfit.session import work_dir
from gridfit.tables import read_table

CELL_COLS = ["maze_id", "pos", "cell_idx", "row_idx", "col_idx", "border", "role"]
#: Pixel size of one cell in drawings.
CELL_SIZE = 50


def maze_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "maze_cells").select(*CELL_COLS)


def wall_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = maze_cells(spark, data_dir).select("maze_id", "pos", "border")
    return ops.wall_flags(cells)


def corner_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.corner_cells(maze_cells(spark, data_dir))


def dead_end_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dead_end_cells(maze_cells(spark, data_dir))


def intersection_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.intersection_cells(maze_cells(spark, data_dir))


def cells_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = maze_cells(spark, data_dir).select("maze_id", "pos", "role")
    return ops.cells_by_role(cells, (C.ENTRANCE, C.EXIT, 6))


def pack_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = maze_cells(spark, data_dir).select("maze_id", "pos", "border", "role")
    return ops.pack_cells(cells)


def unpack_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the byte each non-negative cell would be stored as (its value mod 256)."""
    cells = (maze_cells(spark, data_dir)
             .where((F.col("border") >= 0) & (F.col("role") >= 0))
             .select("maze_id", "pos",
                     F.pmod(C.pack("role", "border"), F.lit(256)).alias("packed")))
    return ops.unpack_cells(cells).select("maze_id", "pos", "packed", "border", "role", "ok")


def locate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.locate_cells(maze_cells(spark, data_dir).select("maze_id", "pos", "col_idx"))


def to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform a delivery without a position column to the cell schema."""
    raw = read_table(spark, data_dir, "maze_cells").drop("pos")
    return ops.to_cells(raw)


def maze_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.maze_dimensions(maze_cells(spark, data_dir))


def maze_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.maze_endpoints(maze_cells(spark, data_dir))


def wall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.wall_totals(maze_cells(spark, data_dir))


def check_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.check_indices(maze_cells(spark, data_dir))


def check_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.check_endpoints(maze_cells(spark, data_dir))


def check_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.check_grid(maze_cells(spark, data_dir))


def validate_mazes(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Check every maze; returns the verdicts. With ``strict``, an invalid maze fails the job.

    Below ``out_dir`` it writes ``verdicts``, the cells of valid mazes (``cells``) and those
    of invalid mazes with their error (``quarantine``).
    """
    out = (out_dir or f"{work_dir(spark)}/validate_mazes").rstrip("/")
    cells = maze_cells(spark, data_dir)
    V.validate_mazes(cells).write.mode("overwrite").parquet(f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    if strict:
        V.require_valid(verdicts)
    good, bad = V.split_mazes(cells, verdicts)
    good.write.mode("overwrite").parquet(f"{out}/cells")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return verdicts


def corpus_report(cells: DataFrame) -> DataFrame:
    """Per valid maze: dimensions and counts of corners, dead ends and intersections."""
    vc = V.valid_cells(cells)
    return vc.groupBy("maze_id", "width", "height", "n_cells").agg(
        F.count_if(C.is_corner("border")).alias("corners"),
        F.count_if(C.is_dead_end("border")).alias("dead_ends"),
        F.count_if(C.is_intersection("border")).alias("intersections"),
    )


def maze_corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_report(maze_cells(spark, data_dir))


def shape_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per (shape, role) over valid mazes, and how many mazes have such a cell."""
    vc = V.valid_cells(maze_cells(spark, data_dir)).withColumn("shape", C.shape("border"))
    per_maze = vc.groupBy("shape", "role", "maze_id").agg(F.count(F.lit(1)).alias("k"))
    return per_maze.groupBy("shape", "role").agg(
        F.sum("k").alias("n_cells"), F.count(F.lit(1)).alias("n_mazes"))


def canvas_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = V.valid_dimensions(maze_cells(spark, data_dir))
    return dims.select("maze_id",
                       (F.col("width") * CELL_SIZE).alias("canvas_width"),
                       (F.col("height") * CELL_SIZE).alias("canvas_height"))


def solve_mazes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid maze: whether its exit can be reached from its entrance, and in how few moves."""
    return search.solve_mazes(V.valid_cells(maze_cells(spark, data_dir)))


def open_blocked_mazes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid maze: the fewest walls to open on a way from entrance to exit, and such a way."""
    return search.open_mazes(V.valid_cells(maze_cells(spark, data_dir)))


def maze_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = V.valid_dimensions(maze_cells(spark, data_dir))
    return dims.groupBy("width", "height").agg(F.count(F.lit(1)).alias("n_mazes"),
                                               F.sum("n_cells").alias("total_cells"))


def approx_maze_size_quantiles(spark: SparkSession, data_dir: str,
                               qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate size quantiles over all mazes (rank error about 1 / accuracy)."""
    sizes = maze_cells(spark, data_dir).groupBy("maze_id").agg(F.count(F.lit(1)).alias("size"))
    agg = sizes.agg(F.percentile_approx("size", list(qs), accuracy).alias("v"),
                    F.count(F.lit(1)).alias("n_mazes"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select(F.inline(F.arrays_zip(q_arr.alias("q"), F.col("v").alias("size"))),
                       "n_mazes")
               .select(F.col("q").cast("double"), F.col("size").cast("bigint"), "n_mazes"))


def duplicate_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.duplicate_layouts(maze_cells(spark, data_dir))


def approx_distinct_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return layouts.approx_distinct_layouts(maze_cells(spark, data_dir))


def scan_cells_in_order(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cell row in reading order, maze by maze, with its place in the whole table."""
    out = (out_dir or f"{work_dir(spark)}/scan_cells_in_order").rstrip("/")
    return ops.number_in_order(maze_cells(spark, data_dir), f"{out}/sorted")


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the distinct (maze_id, cell_idx) requests of the routes table as positions."""
    keys = (read_table(spark, data_dir, "routes").where(F.col("cell_idx").isNotNull())
            .select("maze_id", F.col("cell_idx").alias("k")).distinct())
    return ops.lookup_cells(maze_cells(spark, data_dir), keys)
