"""Joining per-maze facts onto per-position rows without sending a whole maze to one task.

A join keyed by ``maze_id`` alone puts every row of a maze into one partition, which fails
when one maze holds a large share of all rows. Here the join key is ``(maze_id, block)``
with ``block = pos div BLOCK_ROWS``: the per-position side computes its block from its own
position, and the per-maze side is repeated once for every block in which its maze has
rows. A hot maze is thereby split into blocks of bounded size, positions may lie any
distance apart, and the aggregates that follow the join still combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Positions per join block.
BLOCK_ROWS = 1_000_000
_BLK = "_block"


def join_by_block(rows: DataFrame, per_maze: DataFrame, keys: Sequence[str] = ("maze_id",),
                  how: str = "inner", block_rows: int = BLOCK_ROWS, pos: str = "pos") -> DataFrame:
    """Join ``per_maze`` (one row per key) onto ``rows`` (one row per key and position)."""
    keys = list(keys)
    big = rows.withColumn(_BLK, F.coalesce(F.expr(f"{pos} div {block_rows}"), F.lit(0)).cast("bigint"))
    blocks = big.select(*keys, _BLK).distinct()
    return big.join(blocks.join(per_maze, keys), keys + [_BLK], how).drop(_BLK)
