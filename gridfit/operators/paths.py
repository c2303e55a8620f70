"""Submitted paths: resolving waypoints to cells and checking them.

A path is every ``routes`` row with one ``path_id``, ordered by ``step`` (ties by
``cell_idx``). Rows equal in path_id, step and cell_idx are one waypoint. Checks, first
failure wins: ``UNKNOWN_CELL`` (a null or unmatched cell), ``BAD_START`` (first waypoint is
not an entrance), ``BAD_END`` (last is not an exit), ``NOT_ALIGNED`` (two consecutive
waypoints share neither row nor column). Jumps, repeats and walls are allowed.

Cells are matched on ``(maze_id, cell_idx)``, a key that spreads a hot maze over all
partitions. The corridor check orders waypoints inside blocks of steps of each path, so a
very long path is spread over many tasks too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfit.functions.cells import ENTRANCE, EXIT

ORDER = ["step", "cell_idx"]


def waypoints(routes: DataFrame) -> DataFrame:
    """One row per (path_id, step, cell_idx) with its maze and earliest arrival time."""
    return routes.groupBy("path_id", "step", "cell_idx").agg(
        F.min("maze_id").alias("maze_id"), F.min("submitted_at").alias("submitted_at"))


def cell_index(cells: DataFrame) -> DataFrame:
    """The cell claiming each (maze_id, cell_idx); the smallest pos wins."""
    best = F.min(F.struct("pos", "row_idx", "col_idx", "role")).alias("c")
    return (cells.where(F.col("cell_idx").isNotNull())
                 .groupBy("maze_id", "cell_idx").agg(best)
                 .select("maze_id", "cell_idx", "c.row_idx", "c.col_idx", "c.role"))


def resolve_paths(routes: DataFrame, cells: DataFrame) -> DataFrame:
    """Waypoints with row_idx, col_idx and role of their cell (null when unmatched)."""
    return (waypoints(routes).join(cell_index(cells), ["maze_id", "cell_idx"], "left")
            .select("path_id", "step", "maze_id", "cell_idx", "row_idx", "col_idx", "role",
                    "submitted_at"))


#: Steps per window block of a path in the corridor check.
BLOCK_STEPS = 100_000


def previous_waypoint(rows: DataFrame, path: list[str], value: Column, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Add ``before``, the ``value`` of the waypoint in front, and ``first`` for a path's first.

    The previous waypoint is found without sending a whole path to one task: waypoints
    are windowed per ``(path, step div block_steps)``, and the first waypoint of a
    block takes the last waypoint of the nearest earlier block of its path, found by a
    window over the (few) block summaries of each path.
    """
    rows = rows.withColumn("_value", value).withColumn(
        "_blk", F.floor(F.col("step") / F.lit(block_steps)).cast("bigint"))
    inner = Window.partitionBy(*path, "_blk").orderBy(*ORDER)
    rows = rows.withColumn("_rn", F.row_number().over(inner)).withColumn("_inner", F.lag("_value").over(inner))
    last = rows.groupBy(*path, "_blk").agg(F.max_by("_value", F.struct(*ORDER)).alias("_last"))
    blocks = Window.partitionBy(*path).orderBy("_blk")
    outer = last.select(*path, "_blk", F.lag("_last").over(blocks).alias("_outer"))
    head = F.col("_rn") == 1
    return (rows.join(outer, [*path, "_blk"])
            .withColumn("before", F.when(head, F.col("_outer")).otherwise(F.col("_inner")))
            .withColumn("first", head & F.col("_outer").isNull())
            .drop("_value", "_blk", "_rn", "_inner", "_outer"))


def check_corridors(resolved: DataFrame, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Add ``aligned``: the waypoint shares a row or column with the previous one.

    True for a path's first waypoint; null when either waypoint is unresolved.
    """
    rows = previous_waypoint(resolved, ["path_id"], F.struct("row_idx", "col_idx"), block_steps)
    row, col = F.col("before.row_idx"), F.col("before.col_idx")
    aligned = (F.when(F.col("first"), F.lit(True))
                .when(F.col("row_idx").isNull() | row.isNull(), F.lit(None).cast("boolean"))
                .otherwise((F.col("row_idx") == row) | (F.col("col_idx") == col)))
    return rows.withColumn("aligned", aligned).drop("before", "first")


def path_verdicts(resolved: DataFrame) -> DataFrame:
    """One row per path: maze_id, n_waypoints, valid, error, first_seen."""
    checked = check_corridors(resolved)
    key = F.struct(*ORDER)
    agg = checked.groupBy("path_id").agg(
        F.min("maze_id").alias("maze_id"),
        F.count(F.lit(1)).alias("n_waypoints"),
        F.bool_or(F.col("row_idx").isNull()).alias("unknown"),
        F.min_by("role", key).alias("first_role"),
        F.max_by("role", key).alias("last_role"),
        F.bool_and(F.coalesce("aligned", F.lit(False))).alias("aligned"),
        F.min("submitted_at").alias("first_seen"),
    )
    error = (F.when(F.col("unknown"), F.lit("UNKNOWN_CELL"))
              .when(F.coalesce(F.col("first_role") != ENTRANCE, F.lit(True)), F.lit("BAD_START"))
              .when(F.coalesce(F.col("last_role") != EXIT, F.lit(True)), F.lit("BAD_END"))
              .when(~F.col("aligned"), F.lit("NOT_ALIGNED")))
    return agg.select("path_id", "maze_id", "n_waypoints", error.alias("error"), "first_seen") \
              .withColumn("valid", F.col("error").isNull())


def validate_paths(routes: DataFrame, cells: DataFrame) -> DataFrame:
    """Verdict per path: path_id, maze_id, n_waypoints, valid, error."""
    return (path_verdicts(resolve_paths(routes, cells))
            .select("path_id", "maze_id", "n_waypoints", "valid", "error"))
