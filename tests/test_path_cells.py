"""Walls and cells under submitted paths, against following every move cell by cell."""

import os
import random
from collections import Counter, defaultdict

import pytest

from gridfit.operators.path_cells import copied_paths
from gridfit.plans import mazes, routes
from gridfit.tables import read_table

from .conftest import data_root
from .fixtures import cells_df


def folder(name):
    return os.path.join(data_root(), name)


def tables(spark, path):
    cells = read_table(spark, path, "maze_cells").collect()
    place, walls = {}, defaultdict(int)
    for c in sorted(cells, key=lambda c: c.pos, reverse=True):
        place[c.maze_id, c.cell_idx] = (c.row_idx, c.col_idx)
    for c in cells:
        if c.border is not None and 0 <= c.border <= 15:
            walls[c.maze_id, c.row_idx, c.col_idx] |= c.border
    paths = defaultdict(set)
    for r in read_table(spark, path, "routes").collect():
        paths[r.maze_id, r.path_id].add((r.step, r.cell_idx is not None, r.cell_idx or 0))
    return place, walls, {k: [place.get((k[0], i)) if known else None for _, known, i in sorted(v)] for k, v in paths.items()}


def between(a, b):
    """All cells of a straight move, its ends included."""
    (r, c), (r2, c2) = a, b
    dr, dc = (r2 > r) - (r2 < r), (c2 > c) - (c2 < c)
    return [(r + k * dr, c + k * dc) for k in range(max(abs(r2 - r), abs(c2 - c)) + 1)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_crossings_equal_following_every_move(spark, name):
    _, walls, paths = tables(spark, folder(name))
    expected = {}
    for (maze, path), points in paths.items():
        straight = [(a, b) for a, b in zip(points, points[1:]) if a and b and (a[0] == b[0] or a[1] == b[1])]
        crossing = 0
        for a, b in straight:
            cells = between(a, b)
            crossing += any(
                walls.get((maze, *x), 0) & out or walls.get((maze, *y), 0) & into
                for x, y in zip(cells, cells[1:])
                for out, into in [{(0, 1): (8, 4), (0, -1): (4, 8), (1, 0): (2, 1), (-1, 0): (1, 2)}[y[0] - x[0], y[1] - x[1]]])
        expected[maze, path] = (len(points) - 1, len(straight), crossing)
    found = routes.path_wall_crossings(spark, folder(name)).collect()
    assert len(found) == len(expected)
    assert {(r.maze_id, r.path_id): (r.pairs, r.straight_pairs, r.crossing_pairs) for r in found} == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_traffic_equals_following_every_path(spark, name):
    path = folder(name)
    *_, paths = tables(spark, path)
    good = {r.maze_id for r in mazes.validate_mazes(spark, path).where("valid").collect()}
    valid = {(r.maze_id, r.path_id) for r in routes.validate_path_submissions(spark, path).where("valid").collect()}
    expected = Counter()
    for key, points in paths.items():
        if key in valid and key[0] in good:
            covered = {cell for a, b in zip(points, [*points[1:], points[-1]]) for cell in between(a, b)}
            expected.update((key[0], *cell) for cell in covered)
    found = routes.cell_traffic(spark, path).collect()
    assert len(found) == len(expected)
    assert {(r.maze_id, r.row_idx, r.col_idx): r.n_paths for r in found} == expected


def copies(cells, paths):
    """{(maze, path): (first path, paths)} of valid paths with equal ways, by writing out every way."""
    ways = defaultdict(list)
    for (maze, path), points in paths.items():
        known = [cells.get((maze, i)) for _, i in points]
        if None in known or known[0][2] != 3 or known[-1][2] != 4:
            continue
        places = [x[:2] for x in known]
        if all(a[0] == b[0] or a[1] == b[1] for a, b in zip(places, places[1:])):
            way = places[:1] + [x for a, b in zip(places, places[1:]) for x in between(a, b)[1:]]
            ways[maze, tuple(way)].append(path)
    return {(maze, path): (min(group), len(group)) for (maze, _), group in ways.items() if len(group) > 1 for path in group}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_copied_paths_equal_written_out_ways(spark, name):
    cells, paths = {}, defaultdict(set)
    for c in sorted(read_table(spark, folder(name), "maze_cells").collect(), key=lambda c: c.pos, reverse=True):
        cells[c.maze_id, c.cell_idx] = (c.row_idx, c.col_idx, c.role)
    for r in read_table(spark, folder(name), "routes").collect():
        paths[r.maze_id, r.path_id].add((r.step, -1 if r.cell_idx is None else r.cell_idx))
    expected = copies(cells, {k: sorted(v) for k, v in paths.items()})
    found = routes.copied_paths(spark, folder(name)).collect()
    assert {(r.maze_id, r.path_id): (r.first_path_id, r.n_paths) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("block_steps", [1, 3, 1000])
def test_ways_cut_differently_are_copies(spark, block_steps):
    # A made-up open maze of 5 x 5 cells; random walks from the entrance to the exit, cut in two ways.
    pick = random.Random(4)
    rows = [("m", k, k, k // 5, k % 5, 0, {0: 3, 24: 4}.get(k, 0)) for k in range(25)]
    paths = {}
    for path in range(0, 120, 2):
        at, way = (0, 0), [(0, 0)]
        for _ in range(pick.randrange(5)):
            to = (at[0], pick.randrange(5)) if pick.random() < 0.5 else (pick.randrange(5), at[1])
            way, at = way + between(at, to)[1:], to
        way += between(at, (at[0], 4))[1:] + between((at[0], 4), (4, 4))[1:]
        turns = [b for a, b, c in zip(way, way[1:], way[2:]) if (b[0] - a[0], b[1] - a[1]) != (c[0] - b[0], c[1] - b[1])]
        for k, points in enumerate([way, [way[0], *turns, turns[-1] if turns else way[0], way[-1]]]):
            paths["m", path + k] = [(step, r * 5 + c) for step, (r, c) in enumerate(points)]
    frame = spark.createDataFrame([(*key, *x) for key, points in paths.items() for x in points],
                                  "maze_id string, path_id long, step long, cell_idx long")
    expected = copies({(m, i): (r, c, role) for m, _, i, r, c, _, role in rows}, paths)
    found = copied_paths(frame.union(frame), cells_df(spark, rows), block_steps).collect()
    assert len(expected) == 120
    assert {(r.maze_id, r.path_id): (r.first_path_id, r.n_paths) for r in found} == expected and len(found) == 120
