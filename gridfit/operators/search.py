"""Shortest ways through grid mazes of any size.

A maze is cut into square tiles. A task floods a tile from the entrance, or from where other
tiles lead into it, and reports where the flood leaves the tile and after how many moves. Tiles
that are reached sooner than before are flooded again, until nothing improves. Most mazes are
one tile: a task floods many of them at once, and they are done after the first round; a huge one is spread over many tasks, and the number
of rounds follows the tiles along its longest way, not its cells.

Ways that may break through walls are found alike: a broken wall counts as more moves than any
way can have. The way itself is then followed back from the exit, again tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.functions import cells as C
from gridfit.session import stage

#: Cells along a tile's side.
TILE = 256
#: Cells of small mazes that are searched together.
TOGETHER = 1 << 17
FAR = np.iinfo(np.int64).max
#: What breaking a wall costs, in moves.
WALL = 1 << 32

_KEYS = ["maze_id", "tile_row", "tile_col"]
_LEAVES = "array<struct<tile_row: long, tile_col: long, row: int, col: int, side: int, moves: long>>"
_STATE = ("maze_id string, height long, width long, tile_row long, tile_col long, walls binary, exit int, "
          f"moves binary, reached long, exit_moves long, leaves {_LEAVES}, way array<long>")
#: Each side of a cell: its bit, the bit of the cell beyond, and the step there.
_SIDES = ((C.TOP, C.BOTTOM, -1, 0), (C.BOTTOM, C.TOP, 1, 0), (C.LEFT, C.RIGHT, 0, -1), (C.RIGHT, C.LEFT, 0, 1))


#: Per side of every cell: the cell beyond, whether there is one, and whether no wall is between.
Sides = list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def neighbours(walls: np.ndarray, heights: np.ndarray, widths: np.ndarray) -> Sides:
    """The sides of all cells of some grids, whose ``walls`` lie one grid after the other."""
    sizes = heights * widths
    every = np.arange(len(walls))
    height, width = np.repeat(heights, sizes), np.repeat(widths, sizes)
    row, col = np.divmod(every - np.repeat(np.cumsum(sizes) - sizes, sizes), width)
    sides = []
    for own, other, down, right in _SIDES:
        inside = (row + down >= 0) & (row + down < height) & (col + right >= 0) & (col + right < width)
        beyond = np.where(inside, every + down * width + right, every)
        sides.append((beyond, inside, inside & (walls & own == 0) & (walls[beyond] & other == 0)))
    return sides


def flood(sides: Sides, moves: np.ndarray, starts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Lower ``moves`` (per cell, in place) by entering at ``starts`` after so many moves.

    Grids are flooded side by side. Returns the cells whose moves are fewer now.
    """
    order = np.argsort(after, kind="stable")
    starts, after = starts[order], after[order]
    edge, at, now, lowered = np.empty(0, np.int64), 0, 0, [np.empty(0, np.int64)]
    while len(edge) or at < len(starts):
        if not len(edge):
            now = int(after[at])
        until = at + int(np.searchsorted(after[at:], now, "right"))
        edge = np.concatenate([edge, starts[at:until]])
        edge = np.unique(edge[moves[edge] > now])
        moves[edge] = now
        lowered.append(edge)
        at, now = until, now + 1
        edge = np.concatenate([beyond[edge[free[edge]]] for beyond, _, free in sides])
        edge = edge[moves[edge] > now]
    return np.concatenate(lowered)


def break_through(sides: Sides, costs: np.ndarray, starts: np.ndarray, after: np.ndarray) -> None:
    """As ``flood``, but sides with walls can be passed too, for ``WALL`` moves more."""
    while len(starts):
        level = after // WALL == after.min() // WALL
        lowered = flood(sides, costs, starts[level], after[level])
        later, at = [starts[~level]], [after[~level]]
        for beyond, inside, free in sides:
            here = lowered[inside[lowered] & ~free[lowered]]
            later.append(beyond[here])
            at.append(costs[here] + 1 + WALL)
        starts, after = np.concatenate(later), np.concatenate(at)
        useful = costs[starts] > after
        starts, after = starts[useful], after[useful]


def ways_back(sides: Sides, costs: np.ndarray, exits: np.ndarray) -> list[np.ndarray]:
    """For each of ``exits``: the cells on a cheapest way that ends there, in order."""
    which, at = np.arange(len(exits)), exits
    steps = [(which, at)]
    while True:
        going = costs[at] > 0
        which, at = which[going], at[going]
        if not len(at):
            break
        before = np.full(len(at), -1)
        # The first side that leads back is taken.
        for beyond, inside, free in reversed(sides):
            to = beyond[at]
            leads = inside[at] & (costs[at] - costs[to] == np.where(free[at], 1, 1 + WALL))
            before[leads] = to[leads]
        at = before
        steps.append((which, at))
    which, cells = (np.concatenate(x) for x in zip(*reversed(steps), strict=True))
    order = np.argsort(which, kind="stable")
    return np.split(cells[order], np.cumsum(np.bincount(which, minlength=len(exits)))[:-1]) if len(exits) else []


def _leaves(walls: np.ndarray, moves: np.ndarray, better: np.ndarray, tile: tuple[int, int], size: tuple[int, int],
            side: int, breaking: bool) -> list[tuple]:
    """Where improved cells at the tile's rim lead into the neighbouring tiles.

    With ``breaking``, they also lead through their own walls; the side is then 0, as it is paid for.
    """
    out = []
    for own, other, down, right in _SIDES:
        rim = np.zeros(walls.shape, bool)
        rim[(0 if down < 0 else -1) if down else slice(None), (0 if right < 0 else -1) if right else slice(None)] = True
        for r, c in np.argwhere(rim & better & ((walls & own == 0) | breaking)).tolist():
            row, col = tile[0] * side + r + down, tile[1] * side + c + right
            if 0 <= row < size[0] and 0 <= col < size[1]:
                wall = bool(walls[r, c] & own)
                out.append((row // side, col // side, row % side, col % side, 0 if wall else other,
                            int(moves[r, c]) + 1 + wall * WALL))
    return out


def _flooded(row, starts, after, side: int, breaking: bool) -> tuple:
    tile, size = (row.tile_row, row.tile_col), (row.height, row.width)
    shape = tuple(min(side, size[k] - tile[k] * side) for k in range(2))
    walls = np.frombuffer(row.walls, np.uint8).reshape(shape)
    before = np.frombuffer(row.moves, np.int64).reshape(shape)
    moves = before.copy()
    sides = neighbours(walls.ravel(), *np.array(shape)[:, None])
    (break_through if breaking else flood)(sides, moves.ravel(), starts, after)
    out = moves.ravel()[row.exit] if row.exit >= 0 else FAR
    return (row.maze_id, *size, *tile, row.walls, row.exit, moves.tobytes(), int((moves < FAR).sum()),
            None if out == FAR else int(out), _leaves(walls, moves, moves < before, tile, size, side, breaking), None)


def _whole(mazes: pd.DataFrame, breaking: bool) -> pd.DataFrame:
    """Mazes of one tile, all searched together. Nothing else needs their cells afterwards."""
    sizes = mazes["cells"].map(len).to_numpy()
    maze = np.repeat(np.arange(len(mazes)), sizes)
    cells = np.sort(np.concatenate(mazes["cells"].to_list()) + (maze << 40))
    role, sides = cells >> 4 & 15, neighbours(cells & 15, mazes["height"].to_numpy(), mazes["width"].to_numpy())
    moves, entrances = np.full(len(cells), FAR), np.flatnonzero(role == C.ENTRANCE)
    (break_through if breaking else flood)(sides, moves, entrances, np.zeros(len(entrances), np.int64))
    exits = np.flatnonzero((role == C.EXIT) & (moves < FAR))
    out, ways = np.full(len(mazes), None), np.full(len(mazes), None)
    out[maze[exits]] = moves[exits]
    if breaking:
        first = np.cumsum(sizes) - sizes
        for k, way in zip(maze[exits].tolist(), ways_back(sides, moves, exits), strict=True):
            ways[k] = way - first[k]
    return mazes.assign(moves=b"", reached=np.bincount(maze[moves < FAR], minlength=len(mazes)),
                        exit_moves=pd.array(out, "Int64"), leaves=None, way=ways)[_names()]


def _first(side: int, breaking: bool):
    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = (batch["height"] <= side) & (batch["width"] <= side)
            mazes = batch[whole]
            for _, part in mazes.groupby((mazes["height"] * mazes["width"]).cumsum() // TOGETHER):
                yield _whole(part, breaking)
            rows = []
            for row in batch[~whole].itertuples():
                cells = np.sort(np.asarray(row.cells, np.int64))
                role, walls = cells >> 4 & 15, (cells & 15).astype(np.uint8)
                exits, entrance = np.flatnonzero(role == C.EXIT), np.flatnonzero(role == C.ENTRANCE)
                row = row._replace(walls=walls.tobytes(), moves=np.full(len(cells), FAR).tobytes(),
                                   exit=int(exits[0]) if len(exits) else -1)
                rows.append(_flooded(row, entrance, np.zeros(len(entrance), np.int64), side, breaking))
            yield pd.DataFrame(rows, columns=_names())

    return first


def _further(side: int, breaking: bool):
    def further(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                width = min(side, row.width - row.tile_col * side)
                walls = np.frombuffer(row.walls, np.uint8)
                entries = np.array([(x["row"] * width + x["col"], x["side"], x["moves"]) for x in row.entries], np.int64)
                wall = walls[entries[:, 0]] & entries[:, 1] != 0
                if breaking:
                    entries[wall, 2] += WALL
                else:
                    entries = entries[~wall]
                rows.append(_flooded(row, entries[:, 0], entries[:, 2], side, breaking))
            yield pd.DataFrame(rows, columns=_names())

    return further


def _names() -> list[str]:
    return ["maze_id", "height", "width", "tile_row", "tile_col", "walls", "exit", "moves", "reached", "exit_moves", "leaves",
            "way"]


def _searched(cells: DataFrame, side: int, breaking: bool = False) -> tuple[DataFrame, DataFrame]:
    """Mazes of one tile, done, and all tiles of the others with the fewest moves to each cell."""
    place = (F.col("row_idx") % side) * side + F.col("col_idx") % side
    tiles = (cells.groupBy("maze_id", "height", "width", F.expr(f"row_idx div {side}").alias("tile_row"),
                           F.expr(f"col_idx div {side}").alias("tile_col"))
             .agg(F.collect_list(place * 256 + F.col("role") * 16 + F.col("border")).alias("cells"))
             .withColumns({"walls": F.lit(b""), "moves": F.lit(b""), "exit": F.lit(-1)}))
    state = stage(tiles.mapInPandas(_first(side, breaking), _STATE), "tiles")
    split = (F.col("height") > side) | (F.col("width") > side)
    done = state.where(~split)
    waiting = active = state.where(split)
    while True:
        entries = (active.select("maze_id", F.inline("leaves")).groupBy(*_KEYS, "row", "col", "side")
                   .agg(F.min("moves").alias("moves")).groupBy(*_KEYS)
                   .agg(F.collect_list(F.struct("row", "col", "side", "moves")).alias("entries")))
        entries = stage(entries, "entries")
        if entries.isEmpty():
            break
        active = stage(waiting.join(entries, _KEYS).mapInPandas(_further(side, breaking), _STATE), "tiles")
        waiting = stage(waiting.join(entries, _KEYS, "left_anti").unionByName(active), "tiles")
    return done, waiting


def solve_mazes(cells: DataFrame, side: int = TILE) -> DataFrame:
    """Per maze: whether its exit can be reached, the fewest ``moves``, and ``reached_cells``.

    ``cells`` are those of valid mazes within their grids, with ``height`` and ``width``
    (``validate.valid_cells``). A move leads to a neighbouring cell unless either cell has a
    wall between them. Without an entrance in the grid, nothing is reached.
    """
    done, tiles = _searched(cells, side)
    found = tiles.groupBy("maze_id").agg(F.min("exit_moves").alias("exit_moves"), F.sum("reached").alias("reached"))
    return (done.select(found.columns).union(found).withColumnsRenamed({"exit_moves": "moves", "reached": "reached_cells"})
            .select("maze_id", F.col("moves").isNotNull().alias("solvable"), "moves", "reached_cells"))


def _follow(row, side: int) -> tuple | None:
    """The way back through a tile from one of the cells asked for, and where it may go on."""
    width, height = min(side, row.width - row.tile_col * side), min(side, row.height - row.tile_row * side)
    walls, costs = np.frombuffer(row.walls, np.uint8), np.frombuffer(row.moves, np.int64)

    def leads(at: int, wall: int, cost: int) -> bool:
        return costs[at] < FAR and costs[at] + 1 + (WALL if walls[at] & wall else 0) == cost

    found = [x["row"] * width + x["col"] for x in row.entries if leads(x["row"] * width + x["col"], x["side"], x["moves"])]
    if not found:
        return None
    way, further = [found[0]], []
    while not further and costs[way[-1]] > 0:
        r, c = divmod(way[-1], width)
        for own, other, down, right in _SIDES:
            y, x, cost = r + down, c + right, int(costs[way[-1]])
            # A wall that this cell declares is paid for, whatever the other one declares.
            wall, cost = (0, cost - WALL) if walls[way[-1]] & own else (other, cost)
            if 0 <= y < height and 0 <= x < width:
                if leads(y * width + x, wall, cost):
                    way.append(y * width + x)
                    further = []
                    break
            else:
                y, x = row.tile_row * side + y, row.tile_col * side + x
                if 0 <= y < row.height and 0 <= x < row.width:
                    further.append((y // side, x // side, y % side, x % side, wall, cost))
        else:
            if not further:
                raise RuntimeError(f"the way through maze {row.maze_id!r} is broken off")
    cells = [(row.tile_row * side + at // width) * row.width + row.tile_col * side + at % width for at in way]
    return row.maze_id, cells, further


def _followed(side: int):
    def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_follow(row, side) for row in batch.itertuples()]
            yield pd.DataFrame([x for x in rows if x], columns=["maze_id", "cells", "leaves"])

    return followed


def open_mazes(cells: DataFrame, side: int = TILE) -> DataFrame:
    """Per maze, a way from entrance to exit that breaks the fewest walls, and of those the shortest.

    ``cells`` as for ``solve_mazes``. ``way`` lists the cells by index. All is null for mazes whose
    entrance or exit isn't in the grid. A way is one value, so it must fit into a task.
    """
    done, tiles = _searched(cells, side, breaking=True)
    width = F.least(F.lit(side), F.col("width") - F.col("tile_col") * side)
    asked = tiles.where("exit_moves is not null").select(*_KEYS, F.array(F.struct(
        F.floor(F.col("exit") / width).cast("int").alias("row"), (F.col("exit") % width).cast("int").alias("col"),
        F.lit(0).alias("side"), (F.col("exit_moves") + 1).alias("moves"))).alias("entries"))
    parts = []
    while True:
        rows = tiles.join(asked, _KEYS).mapInPandas(_followed(side), f"maze_id string, cells array<long>, leaves {_LEAVES}")
        # Several tiles may lead to the same cell equally well.
        one = rows.groupBy("maze_id").agg(F.min(F.struct("cells", "leaves")).alias("x")).select("maze_id", "x.*")
        parts.append(stage(one, "ways").withColumn("part", F.lit(-len(parts))))
        asked = stage(parts[-1].select("maze_id", F.inline("leaves")).groupBy(*_KEYS).agg(
            F.collect_list(F.struct("row", "col", "side", "moves")).alias("entries")), "entries")
        if asked.isEmpty():
            break
    ways = reduce(DataFrame.union, parts).groupBy("maze_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("part", F.reverse("cells").alias("cells")))),
                              lambda x: x["cells"])).alias("way"))
    costs = tiles.groupBy("maze_id").agg(F.min("exit_moves").alias("cost"))
    found = costs.join(ways, "maze_id", "left").select("maze_id", "cost", "way")
    return done.select("maze_id", F.col("exit_moves").alias("cost"), "way").union(found).select(
        "maze_id", F.shiftright("cost", 32).alias("walls_to_open"), (F.col("cost") % WALL).alias("moves"), "way")
