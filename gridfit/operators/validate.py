"""Grid validation of the cell table.

A maze is every row with one ``maze_id``. Checks run in a fixed order and the first failure
is reported, so one bad maze never fails a corpus:

``BAD_VALUE``  null field, wall mask outside 0..15, role outside 0..7, negative coordinate;
``BAD_INDEX``  rows ordered by ``pos`` must carry ``pos = cell_idx = 0 .. n-1``, each once;
``MISSING_CELL`` / ``BAD_ROW`` / ``BAD_COLUMN``  the first ``width * height`` positions must
               form a dense row-major grid (first failing position wins);
``ENTRANCE_COUNT`` / ``EXIT_COUNT``  exactly one entrance and one exit.

The plan has two aggregation levels. Rows are first combined per stretch of 64 positions, which
keeps one bit for each position that occurs; then per maze. Both levels combine before they
shuffle, so that about one row in 64 moves, and a hot maze spreads over all partitions. Every
position occurs once if there are as many bits as rows. The row and column checks need the maze's width; instead of
joining it back onto every position, each row's implied width is aggregated per
(maze, width) in a second, map-side-combined pass (see ``_grid_failures_by_width``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.functions import cells as C
from gridfit.operators.blocks import join_by_block

ERROR_ORDER = ("BAD_VALUE", "BAD_INDEX", "MISSING_CELL", "BAD_ROW", "BAD_COLUMN",
               "ENTRANCE_COUNT", "EXIT_COUNT")


def _stretch_level(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Combine rows per maze and 64 positions; keeps what the maze-level checks need."""
    return cells.groupBy(*keys, F.shiftright("pos", 6).alias("stretch")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.bit_or(F.expr("shiftleft(1L, cast(pos & 63 as int))")).alias("seen"),
        F.bool_or(C.bad_value("border", "role")).alias("bad"),
        F.bool_and(F.col("cell_idx") == F.col("pos")).alias("idx_eq"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.max("row_idx").alias("row_max"),
        F.max("col_idx").alias("col_max"),
        F.count_if(F.col("role") == C.ENTRANCE).alias("n_e"),
        F.count_if(F.col("role") == C.EXIT).alias("n_x"),
    )


def _maze_level(stretches: DataFrame, keys: list[str]) -> DataFrame:
    m = stretches.groupBy(*keys).agg(
        F.sum("cnt").alias("n"),
        F.sum(F.bit_count("seen")).alias("n_pos"),
        F.bool_or("bad").alias("bad"),
        F.min("min_pos").alias("min_pos"),
        F.max("max_pos").alias("max_pos"),
        F.bool_and("idx_eq").alias("idx_eq"),
        (F.max("col_max") + 1).alias("width"),
        (F.max("row_max") + 1).alias("height"),
        F.sum("n_e").alias("n_entrances"),
        F.sum("n_x").alias("n_exits"),
    )
    index_ok = ((F.col("n_pos") == F.col("n")) & (F.col("min_pos") == 0)
                & (F.col("max_pos") == F.col("n") - 1) & F.col("idx_eq"))
    return (m.withColumn("index_ok", index_ok)
             .withColumn("area", F.try_multiply("width", "height")))


def _grid_failures(pc: DataFrame, dims: DataFrame, keys: list[str]) -> DataFrame:
    """First position below width*height whose row or column is wrong, per maze.

    Only meaningful when positions are unique (the index check passed), so the
    per-position minimum is the row itself.
    """
    p = F.col("pos")
    w = F.col("width")
    inside = (p >= 0) & (p < F.coalesce(F.col("area"), F.lit(2**62).cast("bigint")))
    joined = join_by_block(pc.select(*keys, "pos", "row_idx", "col_idx"), dims, keys)
    err = (F.when(F.col("row_idx") != F.expr("pos div width"), F.lit("BAD_ROW"))
            .when(F.col("col_idx") != F.expr("pos % width"), F.lit("BAD_COLUMN")))
    guarded = F.when(inside & (w > 0), err)
    return (joined.withColumn("err", guarded)
                  .where(F.col("err").isNotNull())
                  .groupBy(*keys)
                  .agg(F.min(F.struct("pos", "err")).alias("g")))


def _grid_failures_by_width(cells: DataFrame, dims: DataFrame, keys: list[str]) -> DataFrame:
    """First position below width*height whose row or column is wrong, per maze, for
    mazes whose positions are exactly 0..n-1.

    With unique positions and ``width = max col_idx + 1``, the row at ``p`` is in place iff
    ``p - col_idx = row_idx * width``. Each row therefore implies one width,
    ``(p - col_idx) / row_idx`` (none for a row-0 cell in place, -1 when no width fits),
    and the first failure is the smallest ``p`` whose implied width differs from the
    maze's. Grouping by (maze, implied width) is an aggregate that combines map-side (a
    valid maze has at most two groups), so no per-position row is shuffled again.
    """
    p, r, c = F.col("pos"), F.col("row_idx"), F.col("col_idx")
    u = p - c
    implied = (F.when(r == 0, F.when(u == 0, F.lit(None).cast("bigint")).otherwise(F.lit(-1)))
                .when((r > 0) & (u >= 0) & (F.pmod(u, r) == 0), F.expr("(pos - col_idx) div row_idx"))
                .otherwise(F.lit(-1)))
    by_width = (cells.withColumn("w", implied).where(F.col("w").isNotNull())
                     .groupBy(*keys, "w")
                     .agg(F.min(F.struct("pos", "row_idx", "col_idx")).alias("f")))
    wrong = (by_width.join(dims, keys)
                     .where((F.col("w") != F.col("width"))
                            & (F.col("f.pos") < F.coalesce(F.col("area"), F.lit(2**62).cast("bigint")))))
    first = wrong.groupBy(*keys, "width").agg(F.min("f").alias("f"))
    err = F.when(F.col("f.row_idx") != F.expr("f.pos div width"), F.lit("BAD_ROW")) \
           .otherwise(F.lit("BAD_COLUMN"))
    return first.select(*keys, F.struct(F.col("f.pos").alias("pos"), err.alias("err")).alias("g"))


def maze_verdicts(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per maze: the measured facts and the first failing check.

    ``keys`` name a maze (default ``maze_id``; file versions use maze_id and modified_at).
    Columns: keys, n, width, height, area, n_entrances, n_exits, error, bad_pos,
    surplus_cells, valid.
    """
    keys = keys or ["maze_id"]
    m = _maze_level(_stretch_level(cells, keys), keys)
    grid = _grid_failures_by_width(cells, m.where("index_ok and not bad")
                                   .select(*keys, "width", "area"), keys)
    v = m.join(grid, keys, "left")
    n, area = F.col("n"), F.col("area")
    # With unique positions 0..n-1, the first missing grid position is n, and any row or
    # column failure lies below it.
    missing = F.coalesce(area > n, F.lit(True))
    grid_err = F.coalesce(F.col("g.err"), F.when(missing, F.lit("MISSING_CELL")))
    grid_pos = F.coalesce(F.col("g.pos"), F.when(missing, n))
    error = (F.when(F.col("bad"), F.lit("BAD_VALUE"))
              .when(~F.col("index_ok"), F.lit("BAD_INDEX"))
              .when(grid_err.isNotNull(), grid_err)
              .when(F.col("n_entrances") != 1, F.lit("ENTRANCE_COUNT"))
              .when(F.col("n_exits") != 1, F.lit("EXIT_COUNT")))
    structural = F.col("bad") | ~F.col("index_ok")
    surplus = F.when(~structural,
                     F.coalesce(F.greatest(F.lit(0).cast("bigint"), n - area), F.lit(0)))
    return v.select(
        *keys, "n", "width", "height", "area", "n_entrances", "n_exits",
        error.alias("error"),
        F.when(~structural & grid_err.isNotNull(), grid_pos).alias("bad_pos"),
        surplus.cast("bigint").alias("surplus_cells"),
    ).withColumn("valid", F.col("error").isNull())


def validate_mazes(cells: DataFrame) -> DataFrame:
    """One row per maze: ``maze_id, valid, error, bad_pos, surplus_cells``."""
    return maze_verdicts(cells).select("maze_id", "valid", "error", "bad_pos", "surplus_cells")


class InvalidMaze(ValueError):
    """A maze broke a rule where all had to be valid."""


def require_valid(verdicts: DataFrame) -> None:
    """Raise ``InvalidMaze``, naming a maze and its error, unless all of ``verdicts`` are valid."""
    bad = verdicts.where("not valid").select("maze_id", "error").first()
    if bad:
        raise InvalidMaze(f"maze {bad.maze_id!r}: {bad.error}")


def valid_dimensions(cells: DataFrame) -> DataFrame:
    """``maze_id, width, height, n_cells`` of the mazes that pass every check."""
    return (maze_verdicts(cells).where("valid")
            .select("maze_id", "width", "height", F.col("area").alias("n_cells")))


def valid_cells(cells: DataFrame, dims: DataFrame | None = None) -> DataFrame:
    """Cells of valid mazes at positions below width*height, with width and height attached.

    Surplus rows beyond the grid are dropped; positions are unique in a valid maze.
    """
    if dims is None:
        dims = valid_dimensions(cells)
    return (join_by_block(cells, dims)
            .where(F.col("pos") < F.col("n_cells")))


def split_mazes(cells: DataFrame, verdicts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(cells of valid mazes, cells of invalid mazes with their ``error``)."""
    if verdicts is None:
        verdicts = validate_mazes(cells)
    good = join_by_block(cells, verdicts.where("valid").select("maze_id"))
    bad = join_by_block(cells, verdicts.where("not valid").select("maze_id", "error"))
    return good, bad


def check_indices(cells: DataFrame) -> DataFrame:
    """Per maze: ``n_rows`` and ``ok`` when pos and cell_idx both run 0..n-1, each once."""
    m = _maze_level(_stretch_level(cells, ["maze_id"]), ["maze_id"])
    return m.select("maze_id", F.col("n").alias("n_rows"), F.col("index_ok").alias("ok"))


def check_endpoints(cells: DataFrame) -> DataFrame:
    """Per maze over all rows: entrance and exit counts; ``ok`` when both are one."""
    agg = cells.groupBy("maze_id").agg(
        F.count_if(F.col("role") == C.ENTRANCE).alias("n_entrances"),
        F.count_if(F.col("role") == C.EXIT).alias("n_exits"))
    return agg.withColumn("ok", (F.col("n_entrances") == 1) & (F.col("n_exits") == 1))


def check_grid(cells: DataFrame) -> DataFrame:
    """First position below width*height that breaks the dense row-major grid, per maze.

    Works on any delivery, including repeated or missing positions. The cell at ``p`` is
    the row with ``pos = p`` and the smallest (cell_idx, row_idx, col_idx). A position is
    missing when no row has it; the first missing one is found without enumerating the grid:
    it is 0 when 0 is absent, else the smallest ``q + 1`` absent for a present ``q``. That is
    an anti-join keyed by position, which stays balanced for a hot maze.
    """
    dims = cells.groupBy("maze_id").agg((F.max("col_idx") + 1).alias("width"),
                                        (F.max("row_idx") + 1).alias("height"))
    dims = dims.withColumn("area", F.try_multiply("width", "height"))
    at = (cells.where(F.col("pos") >= 0).groupBy("maze_id", "pos")
               .agg(F.min(F.struct("cell_idx", "row_idx", "col_idx")).alias("c"))
               .select("maze_id", "pos", F.col("c.row_idx").alias("row_idx"),
                       F.col("c.col_idx").alias("col_idx")))
    present = at.select("maze_id", "pos")
    after_gap = (present.select("maze_id", (F.col("pos") + 1).alias("pos"))
                        .join(present, ["maze_id", "pos"], "left_anti"))
    first_gap = after_gap.groupBy("maze_id").agg(F.min("pos").alias("gap"))
    lowest = present.groupBy("maze_id").agg(F.min("pos").alias("lo"))
    missing = (dims.join(lowest, "maze_id", "left").join(first_gap, "maze_id", "left")
               .select("maze_id", F.when(F.coalesce(F.col("lo") > 0, F.lit(True)), F.lit(0))
                       .otherwise(F.col("gap")).alias("miss")))
    bad = _grid_failures(at, dims.select("maze_id", "width", "area"),
                         ["maze_id"])
    out = dims.join(missing, "maze_id", "left").join(bad, "maze_id", "left")
    area_ok = F.coalesce(F.col("area"), F.lit(2**62).cast("bigint"))
    miss = F.when((F.col("width") > 0) & (F.col("height") > 0) & (F.col("miss") < area_ok),
                  F.col("miss"))
    gpos = F.col("g.pos")
    use_miss = miss.isNotNull() & (gpos.isNull() | (miss < gpos))
    return out.select(
        "maze_id", "width", "height",
        F.when(use_miss, F.lit("MISSING_CELL")).otherwise(F.col("g.err")).alias("error"),
        F.when(use_miss, miss).otherwise(gpos).alias("bad_pos"),
    )
