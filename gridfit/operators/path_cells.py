"""What submitted paths run over: walls between their waypoints, cells, and whole ways.

Moves may be long, so none is followed cell by cell. Walls along a row or a column are kept as
bits, 64 edges to a number, with the count of all walls before them: a move of any length
crosses a wall if the counts at its two ends differ. Cells are kept as bits of 8 x 8 tiles: a
move sets a run of bits in every eighth cell's tile, and paths that cover a tile in the same way
are counted together before any cell is named.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfit.functions import cells as C
from gridfit.operators.paths import BLOCK_STEPS, ORDER, cell_index, previous_waypoint

PATH = ["maze_id", "path_id"]
LINE = ["maze_id", "along_row", "line"]


def moves(routes: DataFrame, cells: DataFrame) -> DataFrame:
    """Every waypoint with the one before it.

    Columns: ``maze_id``, ``path_id``, ``row_idx`` and ``col_idx`` (null if no cell has the
    waypoint's index), the same of the previous waypoint as ``before``, and ``first``.
    """
    waypoints = routes.select(*PATH, *ORDER).distinct().join(
        cell_index(cells).drop("role"), ["maze_id", "cell_idx"], "left")
    return previous_waypoint(waypoints, PATH, F.struct("row_idx", "col_idx")).select(
        *PATH, "row_idx", "col_idx", "before", "first")


def _straight() -> Column:
    return F.coalesce((F.col("row_idx") == F.col("before.row_idx")) | (F.col("col_idx") == F.col("before.col_idx")),
                      F.lit(False)) & F.col("row_idx").isNotNull()


def _on_line(frame: DataFrame) -> DataFrame:
    """Straight moves as ``line`` (a row if ``along_row``, else a column), ``low`` and ``high``."""
    along = F.col("row_idx") == F.col("before.row_idx")
    here, there = (F.when(along, F.col(f"{x}col_idx")).otherwise(F.col(f"{x}row_idx")) for x in ("", "before."))
    return frame.withColumns({"along_row": along, "line": F.when(along, F.col("row_idx")).otherwise(F.col("col_idx")),
                              "low": F.least(here, there), "high": F.greatest(here, there)})


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))


def _bits_below(place: Column) -> Column:
    return F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int")))


def wall_counts(cells: DataFrame, asked: DataFrame) -> DataFrame:
    """Walls along the rows and columns of every maze, 64 edges to a row.

    Edge ``k`` of a line lies between its cells ``k`` and ``k + 1``, and is a wall if either
    side declares one. ``edges`` has a bit per edge and ``before`` counts the line's walls in
    front of them. Places in ``asked`` (line, ``word``) get a row even without walls.
    """
    row, col = F.col("row_idx"), F.col("col_idx")
    sides = F.array(*[F.struct(C.has_wall("border", bit).alias("wall"), F.lit(along).alias("along_row"), line.alias("line"),
                               edge.alias("edge"))
                      for bit, along, line, edge in ((C.LEFT, True, row, col - 1), (C.RIGHT, True, row, col),
                                                     (C.TOP, False, col, row - 1), (C.BOTTOM, False, col, row))])
    walls = (cells.where(F.col("border").between(0, 15)).select("maze_id", F.inline(sides)).where("wall")
             .select(*LINE, F.shiftright("edge", 6).alias("word"), _bit(F.col("edge")).alias("bit")))
    words = (walls.unionByName(asked.select(*LINE, "word", F.lit(0).cast("long").alias("bit")))
             .groupBy(*LINE, "word").agg(F.bit_or("bit").alias("edges")))
    line = Window.partitionBy(*LINE).orderBy("word")
    return words.withColumn("before", F.sum(F.bit_count("edges")).over(line) - F.bit_count("edges"))


def wall_crossings(routes: DataFrame, cells: DataFrame) -> DataFrame:
    """Per path: its moves (``pairs``), those along a row or column, and those through a wall.

    Mazes and paths need not be valid. A move with an unknown end isn't straight.
    """
    steps = moves(routes, cells)
    straight = _on_line(steps.where(~F.col("first") & _straight())).select(*PATH, "along_row", "line", "low", "high")
    ends = F.explode(F.array("low", "high"))
    asked = straight.select(*LINE, ends.alias("at")).select(*LINE, F.shiftright("at", 6).alias("word")).distinct()
    known = cells.join(asked.select("maze_id").distinct(), "maze_id", "left_semi")
    walls = wall_counts(known, asked)
    for end in ("low", "high"):
        passed = F.col("before") + F.bit_count(F.col("edges").bitwiseAND(_bits_below(F.col(end))))
        straight = (straight.withColumn("word", F.shiftright(end, 6)).join(walls, [*LINE, "word"])
                    .withColumn(f"walls_{end}", passed).drop("word", "edges", "before"))
    crossed = straight.groupBy(*PATH).agg(F.count("*").alias("straight"), F.count_if(F.col("walls_low") < F.col("walls_high"))
                                          .alias("crossing"))
    pairs = steps.groupBy(*PATH).agg(F.count_if(~F.col("first")).alias("pairs"))
    return pairs.join(crossed, PATH, "left").select(
        *PATH, "pairs", F.coalesce("straight", F.lit(0)).alias("straight_pairs"),
        F.coalesce("crossing", F.lit(0)).alias("crossing_pairs"))


def _tiles() -> Column:
    """The 8 x 8 tiles under a move: tile row and column, and a bit for each cell, row by row."""
    def tile(k: Column) -> Column:
        first = F.greatest(F.col("low"), k * 8).bitwiseAND(F.lit(7)).cast("int")
        count = (F.least(F.col("high"), k * 8 + 7).bitwiseAND(F.lit(7)).cast("int") - first)
        across = F.col("line").bitwiseAND(F.lit(7)).cast("int")
        # A run of bits for cells side by side; one bit of every byte for cells below each other.
        beside = F.call_function("shiftleft", F.call_function("shiftleft", F.lit(2).cast("long"), count) - 1, across * 8 + first)
        below = F.call_function("shiftleft", F.call_function(
            "shiftrightunsigned", F.lit(0x0101010101010101), (F.lit(7) - count) * 8), first * 8 + across)
        other = F.shiftright("line", 3)
        return F.struct(F.when(F.col("along_row"), other).otherwise(k).alias("tile_row"),
                        F.when(F.col("along_row"), k).otherwise(other).alias("tile_col"),
                        F.when(F.col("along_row"), beside).otherwise(below).alias("covered"))

    return F.transform(F.sequence(F.shiftright("low", 3), F.shiftright("high", 3)), tile)


def cell_traffic(routes: DataFrame, cells: DataFrame) -> DataFrame:
    """``n_paths`` per cell that at least one path runs over; a path counts once for a cell.

    A path covers its waypoints and all cells between them. Waypoints must be known, and
    moves straight, as in valid paths. A path's first waypoint is a move from itself.
    """
    here = F.struct("row_idx", "col_idx")
    steps = moves(routes, cells).withColumn("before", F.when(F.col("first"), here).otherwise(F.col("before")))
    covered = (_on_line(steps).select(*PATH, F.inline(_tiles()))
               .groupBy(*PATH, "tile_row", "tile_col").agg(F.bit_or("covered").alias("covered")))
    alike = covered.groupBy("maze_id", "tile_row", "tile_col", "covered").agg(F.count("*").alias("n"))
    inside = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda k: F.col("covered").bitwiseAND(_bit(k)) != 0)
    return (alike.select("maze_id", "tile_row", "tile_col", "n", F.explode(inside).alias("k"))
            .groupBy("maze_id", (F.col("tile_row") * 8 + F.shiftright("k", 3)).alias("row_idx"),
                     (F.col("tile_col") * 8 + F.col("k").bitwiseAND(F.lit(7))).alias("col_idx"))
            .agg(F.sum("n").alias("n_paths")))


def copied_paths(routes: DataFrame, cells: DataFrame, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Valid paths that go through the same places in the same order as another of their maze.

    Neither repeated waypoints nor ones in the middle of a straight line matter. A way is known by
    a 128-bit fingerprint: every move enters its two ends, each with its distance from the start
    and the move's direction, and what is entered twice cancels out. So only the places where a
    way turns are left, however it was cut into moves. Long paths are spread over blocks of steps.
    """
    waypoints = routes.select(*PATH, *ORDER).distinct().join(cell_index(cells), ["maze_id", "cell_idx"], "left")
    steps = previous_waypoint(waypoints, PATH, F.struct("row_idx", "col_idx"), block_steps)
    down, right = F.col("row_idx") - F.col("before.row_idx"), F.col("col_idx") - F.col("before.col_idx")
    steps = steps.withColumns({
        "aligned": F.col("first") | _straight(), "moved": F.coalesce(F.abs(down) + F.abs(right), F.lit(0)),
        "direction": F.signum(down) * 2 + F.signum(right), "block": F.floor(F.col("step") / F.lit(block_steps))})
    blocks = steps.groupBy(*PATH, "block").agg(F.sum("moved").alias("length"))
    blocks = blocks.withColumn("earlier", F.sum("length").over(Window.partitionBy(*PATH).orderBy("block")) - F.col("length"))
    within = Window.partitionBy(*PATH, "block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    steps = (steps.withColumn("within", F.sum("moved").over(within)).join(blocks.drop("length"), [*PATH, "block"])
             .withColumn("distance", F.col("earlier") + F.col("within")))

    def ends(seed: int) -> Column:
        start = F.xxhash64(F.lit(seed), F.col("distance") - F.col("moved"), "before.row_idx", "before.col_idx", "direction")
        end = F.xxhash64(F.lit(seed), "distance", "row_idx", "col_idx", "direction")
        return F.bit_xor(F.when(F.col("moved") > 0, start.bitwiseXOR(end)).otherwise(F.lit(0).cast("long")))

    order = F.struct(*ORDER)
    ways = steps.groupBy(*PATH).agg(
        F.min_by("role", order).alias("starts"), F.max_by("role", order).alias("ends"),
        F.bool_and(F.col("aligned") & F.col("row_idx").isNotNull()).alias("sound"),
        F.min_by(F.struct("row_idx", "col_idx"), order).alias("entrance"), F.sum("moved").alias("length"),
        ends(1).alias("low"), ends(2).alias("high"))
    ways = ways.where(F.col("sound") & (F.col("starts") == C.ENTRANCE) & (F.col("ends") == C.EXIT))
    way = ["maze_id", "entrance", "length", "low", "high"]
    groups = ways.groupBy(*way).agg(F.min("path_id").alias("first_path_id"), F.count("*").alias("n_paths")).where("n_paths > 1")
    return ways.join(groups, way).select(*PATH, "first_path_id", "n_paths")
