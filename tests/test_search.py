"""Ways through mazes, against a plain search from cell to cell."""

import heapq
import os
import random
from collections import defaultdict, deque
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from gridfit.operators import search
from gridfit.operators.search import open_mazes, solve_mazes
from gridfit.operators.validate import valid_cells
from gridfit.plans import mazes
from gridfit.plans.mazes import maze_cells

from .conftest import data_root
from .fixtures import demo_cells

SIDES = ((1, 2, -1, 0), (2, 1, 1, 0), (4, 8, 0, -1), (8, 4, 0, 1))


def solved(cells):
    """(solvable, moves, reached) of {(row, col): (border, role)}."""
    start = [k for k, (_, role) in cells.items() if role == 3]
    moves = dict.fromkeys(start, 0)
    waiting = deque(start)
    while waiting:
        r, c = waiting.popleft()
        for own, other, down, right in SIDES:
            to = (r + down, c + right)
            if to in cells and to not in moves and not cells[r, c][0] & own and not cells[to][0] & other:
                moves[to] = moves[r, c] + 1
                waiting.append(to)
    found = [moves[k] for k, (_, role) in cells.items() if role == 4 and k in moves]
    return bool(found), found[0] if found else None, len(moves)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_table_equals_plain_search(spark, name):
    path = os.path.join(data_root(), name)
    cells = defaultdict(dict)
    for c in valid_cells(maze_cells(spark, path)).collect():
        cells[c.maze_id][c.row_idx, c.col_idx] = (c.border, c.role)
    found = {r.maze_id: (r.solvable, r.moves, r.reached_cells) for r in mazes.solve_mazes(spark, path).collect()}
    assert found == {maze: solved(x) for maze, x in cells.items()}


@pytest.mark.parametrize("side", [1000, 7])
def test_tiles_give_the_same_ways(spark, side):
    # Made-up mazes with few walls, so that ways wind through many tiles and back.
    pick = random.Random(6)
    rows, expected = [], {}
    for maze, (height, width) in enumerate([(30, 23), (21, 14), (1, 40), (9, 1), (5, 5)]):
        grid = {(r, c): [sum(b for b in (1, 2, 4, 8) if pick.random() < 0.16), 0] for r in range(height) for c in range(width)}
        first, last = pick.sample(sorted(grid), 2)
        grid[first][1], grid[last][1] = 3, 4
        expected[str(maze)] = solved(grid)
        rows += [(str(maze), height, width, r, c, border, role) for (r, c), (border, role) in grid.items()]
    frame = spark.createDataFrame(rows, "maze_id string, height long, width long, row_idx long, col_idx long, border int, role int")
    found = {r.maze_id: (r.solvable, r.moves, r.reached_cells) for r in solve_mazes(frame, side).collect()}
    assert found == expected


def test_demonstration_maze(spark):
    row = solve_mazes(valid_cells(demo_cells(spark))).first()
    assert (row.solvable, row.moves, row.reached_cells) == (True, 6, 12)


def test_no_mazes(spark):
    assert solve_mazes(valid_cells(demo_cells(spark).limit(0))).collect() == []


def wall_between(cells, a, b):
    """Whether either of two neighbouring cells declares a wall to the other; None if they aren't neighbours."""
    for own, other, down, right in SIDES:
        if (a[0] + down, a[1] + right) == b:
            return bool(cells[a][0] & own or cells[b][0] & other)
    return None


def opened(cells):
    """(walls, moves) of the best way, by a plain search over all cells."""
    waiting, done = [(0, 0, k) for k, (_, role) in cells.items() if role == 3], set()
    while waiting:
        walls, moves, at = heapq.heappop(waiting)
        if cells[at][1] == 4:
            return walls, moves
        if at not in done:
            done.add(at)
            for _, _, down, right in SIDES:
                to = (at[0] + down, at[1] + right)
                if to in cells:
                    heapq.heappush(waiting, (walls + wall_between(cells, at, to), moves + 1, to))
    return None, None


def check_ways(found, mazes):
    assert len(found) == len(mazes)
    for row in found:
        cells = mazes[row.maze_id]
        assert (row.walls_to_open, row.moves) == opened(cells), row.maze_id
        if row.way is None:
            assert row.moves is None
            continue
        width = max(c for _, c in cells) + 1
        way = [divmod(k, width) for k in row.way]
        assert cells[way[0]][1] == 3 and cells[way[-1]][1] == 4 and len(set(way)) == row.moves + 1
        assert sum(wall_between(cells, a, b) for a, b in zip(way, way[1:])) == row.walls_to_open


@pytest.mark.parametrize("side", [1000, 6])
def test_fewest_walls_are_opened(spark, side):
    # Made-up mazes with so many walls that most exits are out of reach.
    pick = random.Random(2)
    rows, mazes = [], {}
    for maze, (height, width) in enumerate([(17, 14), (13, 20), (1, 15), (9, 1), (5, 5), (4, 6)]):
        grid = {(r, c): [sum(b for b in (1, 2, 4, 8) if pick.random() < 0.45), 0] for r in range(height) for c in range(width)}
        first, last = pick.sample(sorted(grid), 2)
        grid[first][1] = 3
        if maze < 5:
            grid[last][1] = 4
        mazes[str(maze)] = grid
        rows += [(str(maze), height, width, r, c, border, role) for (r, c), (border, role) in grid.items()]
    frame = spark.createDataFrame(rows, "maze_id string, height long, width long, row_idx long, col_idx long, border int, role int")
    check_ways(open_mazes(frame, side).collect(), mazes)


def test_small_mazes_are_searched_together():
    # Made-up mazes; every third has no exit.
    pick = random.Random(4)
    rows, grids = [], {}
    for maze in range(60):
        height, width = pick.randint(1, 9), pick.randint(2, 9)
        grid = {(r, c): [sum(b for b in (1, 2, 4, 8) if pick.random() < 0.4), 0] for r in range(height) for c in range(width)}
        first, last = pick.sample(sorted(grid), 2)
        grid[first][1], grid[last][1] = 3, 4 if maze % 3 else 0
        grids[str(maze)] = grid
        cells = [(r * 10 + c) * 256 + role * 16 + border for (r, c), (border, role) in grid.items()]
        rows.append((str(maze), height, width, 0, 0, b"", b"", -1, np.array(pick.sample(cells, len(cells)))))
    batch = pd.DataFrame(rows, columns=["maze_id", "height", "width", "tile_row", "tile_col", "walls", "moves", "exit", "cells"])
    parts = [x for x in search._first(10, True)(iter([batch])) if len(x)]
    assert len(parts) == 1
    check_ways([SimpleNamespace(maze_id=r.maze_id, way=r.way, walls_to_open=None if r.way is None else r.exit_moves >> 32,
                                moves=None if r.way is None else r.exit_moves % search.WALL) for r in parts[0].itertuples()], grids)


def test_of_equal_ways_the_first_side_back_is_taken():
    sides = search.neighbours(np.zeros(6, np.int64), np.array([2]), np.array([3]))
    ways = search.ways_back(sides, np.array([0, 1, 2, 1, 2, 3]), np.array([5, 4]))
    assert [x.tolist() for x in ways] == [[0, 1, 2, 5], [0, 1, 4]]


def test_ways_through_the_table(spark):
    path = os.path.join(data_root(), "odd")
    cells = defaultdict(dict)
    for c in valid_cells(maze_cells(spark, path)).collect():
        cells[c.maze_id][c.row_idx, c.col_idx] = (c.border, c.role)
    check_ways(mazes.open_blocked_mazes(spark, path).collect(), cells)
