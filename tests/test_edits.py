"""Cell edits between file versions: applying them to a version gives the next one."""

import os
from collections import defaultdict

import pytest

from gridfit.operators.edits import maze_edits


def versions_of(cells):
    """Per maze and version: {(row, col): (border, role)}."""
    out = defaultdict(lambda: defaultdict(dict))
    for c in cells.collect():
        out[c.maze_id][c.modified_at][c.row_idx, c.col_idx] = (c.border, c.role)
    return out


def test_sizes_may_change(spark):
    # Two made-up versions of one maze: 2 x 2 cells, then 3 x 1 with a damaged one between them.
    import datetime as dt
    def content(width, height, cells):
        return b"MAZE\x01" + width.to_bytes(4, "little") + height.to_bytes(4, "little") + bytes(cells)
    at = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    rows = [("m", at[0], content(2, 2, [0x31, 0x12, 0x03, 0x44])), ("m", at[1], b"MAZE"), ("m", at[2], content(3, 1, [0x31, 0x92, 0x05]))]
    frame = spark.createDataFrame([(m, t, len(c), c) for m, t, c in rows * 2],
                                  "maze_id string, modified_at timestamp, length long, content binary")
    found = {(r.row_idx, r.col_idx): tuple(r)[5:] for r in maze_edits(frame).collect()}
    assert found == {(0, 1): (2, 1, 2, 9), (0, 2): (None, None, 5, 0), (1, 0): (3, 0, None, None), (1, 1): (4, 4, None, None)}
