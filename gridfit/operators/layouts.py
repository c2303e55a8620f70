"""Layout fingerprints: grouping identical mazes without gathering a maze into one value.

A layout is width, height and the (border, role) at every grid position. Each cell hashes
to a 64-bit value that includes its position, and a maze's fingerprint is the XOR of its
cells' hashes under two independent seeds (128 bits in total). XOR is order-free, so the
fingerprint is a plain aggregate with map-side combining: a maze of any size is reduced
inside every task, never collected. Positions are unique in a valid maze, so no two cells
cancel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.operators.validate import valid_cells


def layout_fingerprints(cells: DataFrame) -> DataFrame:
    """``maze_id, width, height, fp1, fp2`` for every valid maze."""
    vc = valid_cells(cells)
    h1 = F.xxhash64(F.lit("layout-a"), "pos", "border", "role")
    h2 = F.xxhash64(F.lit("layout-b"), "pos", "border", "role")
    return vc.groupBy("maze_id", "width", "height").agg(
        F.bit_xor(h1).alias("fp1"), F.bit_xor(h2).alias("fp2"))


def duplicate_layouts(cells: DataFrame) -> DataFrame:
    """Groups of two or more identical valid mazes: representative, size, width, height."""
    fp = layout_fingerprints(cells)
    groups = fp.groupBy("width", "height", "fp1", "fp2").agg(
        F.min("maze_id").alias("representative"), F.count(F.lit(1)).alias("n_copies"))
    return (groups.where(F.col("n_copies") >= 2)
                  .select("representative", "n_copies", "width", "height"))


def approx_distinct_layouts(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact count of valid mazes and a HyperLogLog estimate of distinct layouts."""
    fp = layout_fingerprints(cells)
    key = F.xxhash64("width", "height", "fp1", "fp2")
    return fp.agg(F.count(F.lit(1)).alias("n_valid"),
                  F.approx_count_distinct(key, rsd).alias("layouts"))
