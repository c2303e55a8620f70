"""Row-level and per-maze operators over the cell table.

A cell table has the columns of ``gridfit.schemas.CELLS``: one row per delivered cell, with
``pos`` (where the row sits in its maze's sequence) and ``cell_idx`` (where it claims to sit).
Per-maze aggregates run with map-side partial aggregation, so a maze holding a large share of
all rows is combined inside every task before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridfit.functions import cells as C
from gridfit.operators.blocks import join_by_block


def to_cells(df: DataFrame, maze_id: str = "maze_id", cell_idx: str = "cell_idx",
             row_idx: str = "row_idx", col_idx: str = "col_idx", border: str = "border",
             role: str | None = "role", pos: str | None = None) -> DataFrame:
    """Conform any table to the cell schema.

    ``pos`` defaults to the cell index and a missing or null role to 0 (none). Null borders
    stay null; no row is dropped or validated.
    """
    role_col = F.coalesce(F.col(role).cast("int"), F.lit(0)) if role else F.lit(0)
    pos_col = F.col(pos) if pos else F.col(cell_idx)
    return df.select(
        F.col(maze_id).cast("string").alias("maze_id"),
        pos_col.cast("bigint").alias("pos"),
        F.col(cell_idx).cast("bigint").alias("cell_idx"),
        F.col(row_idx).cast("bigint").alias("row_idx"),
        F.col(col_idx).cast("bigint").alias("col_idx"),
        F.col(border).cast("int").alias("border"),
        role_col.alias("role"),
    )


def pack_cells(cells: DataFrame) -> DataFrame:
    """Add ``packed = role * 16 + border`` (null if either is null, never clipped)."""
    return cells.withColumn("packed", C.pack("role", "border"))


def unpack_cells(df: DataFrame, packed: str = "packed") -> DataFrame:
    """Split a packed byte into ``border`` and ``role``; ``ok`` is false for roles above 7."""
    return (df.withColumn("border", C.unpack_border(packed))
              .withColumn("role", C.unpack_role(packed))
              .withColumn("ok", F.col("role") <= C.MAX_ROLE))


def wall_flags(cells: DataFrame) -> DataFrame:
    """Add ``has_top``, ``has_bottom``, ``has_left`` and ``has_right`` from the wall mask."""
    for side, bit in C.WALL_SIDES:
        cells = cells.withColumn(f"has_{side}", C.has_wall("border", bit))
    return cells


def corner_cells(cells: DataFrame) -> DataFrame:
    """Cells with two walls at a right angle (masks 5, 6, 9, 10)."""
    return cells.where(C.is_corner("border"))


def dead_end_cells(cells: DataFrame) -> DataFrame:
    """Cells with exactly three walls."""
    return cells.where(C.is_dead_end("border"))


def intersection_cells(cells: DataFrame) -> DataFrame:
    """Cells with at most one wall."""
    return cells.where(C.is_intersection("border"))


def cells_by_role(cells: DataFrame, roles: tuple[int, ...] = (3, 4, 6)) -> DataFrame:
    """Cells whose role is one of ``roles``, labelled with the upper-case role name."""
    return (cells.where(F.col("role").isin(*roles))
                 .withColumn("role_name", C.role_name("role")))


def maze_dimensions(cells: DataFrame) -> DataFrame:
    """Per maze: width and height (largest column and row, plus one) and row count."""
    return cells.groupBy("maze_id").agg(
        (F.max("col_idx") + 1).alias("width"),
        (F.max("row_idx") + 1).alias("height"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def locate_cells(cells: DataFrame, width: DataFrame | None = None) -> DataFrame:
    """Coordinates each position should have: ``pos div width`` and ``pos mod width``.

    ``width`` is a table of ``maze_id, width``; by default it is derived from the cells.
    Negative positions get null coordinates.
    """
    if width is None:
        width = cells.groupBy("maze_id").agg((F.max("col_idx") + 1).alias("width"))
    joined = join_by_block(cells, width)
    ok = (F.col("pos") >= 0) & (F.col("width") > 0)
    return joined.select(
        "maze_id", "pos", "width",
        F.when(ok, F.expr("pos div width")).alias("expected_row"),
        F.when(ok, F.expr("pos % width")).alias("expected_col"),
    )


def _first_with_role(role: int, prefix: str) -> list[Column]:
    first = F.min(F.when(F.col("role") == role, F.struct("pos", "row_idx", "col_idx")))
    return [first.alias(prefix)]


def maze_endpoints(cells: DataFrame) -> DataFrame:
    """Per maze: position and coordinates of the first entrance and the first exit."""
    agg = cells.groupBy("maze_id").agg(*_first_with_role(C.ENTRANCE, "e"),
                                       *_first_with_role(C.EXIT, "x"))
    return agg.select(
        "maze_id",
        F.col("e.pos").alias("entrance_pos"), F.col("e.row_idx").alias("entrance_row"),
        F.col("e.col_idx").alias("entrance_col"),
        F.col("x.pos").alias("exit_pos"), F.col("x.row_idx").alias("exit_row"),
        F.col("x.col_idx").alias("exit_col"),
    )


def wall_totals(cells: DataFrame) -> DataFrame:
    """Per maze over rows with a mask in 0..15: wall sides in total and cells per side."""
    valid = cells.where(F.col("border").between(0, 15))
    aggs = [F.sum(C.wall_count("border")).cast("bigint").alias("walls")]
    for side, bit in C.WALL_SIDES:
        aggs.append(F.count_if(C.has_wall("border", bit)).alias(f"{side}s"))
    return valid.groupBy("maze_id").agg(*aggs)


def dedupe_positions(cells: DataFrame) -> DataFrame:
    """One row per (maze_id, pos): the row with the smallest cell_idx, row_idx, col_idx.

    The shuffle is keyed by position too, so a hot maze spreads over all partitions.
    """
    best = F.min(F.struct("cell_idx", "row_idx", "col_idx", "border", "role")).alias("c")
    return (cells.groupBy("maze_id", "pos").agg(best)
                 .select("maze_id", "pos", "c.*"))


def number_in_order(cells: DataFrame, out: str) -> DataFrame:
    """All rows ordered by maze_id, pos and the other columns, numbered by ``seq`` from 0.

    The sorted rows are written to ``out`` with their partition and place in it. Only the
    partitions' row counts are then added up, so no task sees the whole table.
    """
    columns = ["maze_id", "pos", *[c for c in cells.columns if c not in ("maze_id", "pos")]]
    # The id holds the partition above 33 bits for the place in it.
    cells.select(columns).orderBy(columns).withColumn("_id", F.monotonically_increasing_id()).write.mode(
        "overwrite").parquet(out)
    rows = cells.sparkSession.read.parquet(out).withColumn("_part", F.shiftright("_id", 33))
    first = rows.groupBy("_part").agg(F.count("*").alias("n")).select(
        "_part", F.expr("sum(n) over (order by _part) - n").alias("first"))
    seq = F.col("first") + F.col("_id") - F.shiftleft("_part", 33)
    return rows.join(first, "_part").select(seq.alias("seq"), *columns).orderBy("seq")


def lookup_cells(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Fetch cells by position; ``keys`` has ``maze_id, k``.

    ``k >= 0`` addresses ``pos = k``; a negative ``k`` counts from the end of the maze
    (``pos = n + k`` with ``n`` the maze's row count, 0 for an unknown maze). Unknown mazes
    and positions out of range give null cell columns.
    """
    counts = cells.groupBy("maze_id").agg(F.count(F.lit(1)).alias("n"))
    # The block join keys requests by position, so a hot maze's requests are spread too.
    target = join_by_block(keys, counts, how="left", pos="k").withColumn(
        "pos", F.when(F.col("k") >= 0, F.col("k")).otherwise(F.coalesce("n", F.lit(0)) + F.col("k")))
    found = dedupe_positions(cells)
    return (target.join(found, ["maze_id", "pos"], "left")
                  .select("maze_id", "k", "pos", "row_idx", "col_idx", "border", "role"))
