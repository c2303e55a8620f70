"""Small hand-built inputs: the 4 x 3 demonstration maze and the four-point line fit."""

from __future__ import annotations

from gridfit.schemas import CELLS

# (border, role) of the 4 x 3 demonstration maze, row-major.
DEMO = [(5, 0), (9, 0), (12, 4), (9, 0),
        (14, 0), (12, 0), (6, 0), (8, 0),
        (5, 3), (2, 0), (3, 0), (10, 0)]
DEMO_HEX = "4D415A45" + "01" + "04000000" + "03000000" + "05094C090E0C06083502030A"


def demo_rows(maze_id: str = "demo", width: int = 4):
    return [(maze_id, i, i, i // width, i % width, b, r) for i, (b, r) in enumerate(DEMO)]


def cells_df(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def demo_cells(spark, maze_id: str = "demo"):
    return cells_df(spark, demo_rows(maze_id))


# The spoken line-fit example: points (1, 3.1), (2, 4.9), (3, 7.3), (4, 9.1), features [x, 1].
LINE_POINTS = [(1.0, 3.1), (2.0, 4.9), (3.0, 7.3), (4.0, 9.1)]


def line_points(spark, weights=(1.0, 1.0, 1.0, 1.0), grp: str = "g"):
    rows = [(i, [x, 1.0], y, w, grp) for i, ((x, y), w) in enumerate(zip(LINE_POINTS, weights))]
    return spark.createDataFrame(rows, "row_id bigint, features array<double>, label double, "
                                       "weight double, grp string")
