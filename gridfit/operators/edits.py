"""What changed between the versions of a maze file, cell by cell.

Contents are compared a row of cells at a time, as bytes. Only rows that differ are taken apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridfit.sources.maze_files import HEADER_BYTES, distinct_files, header_fields

KEYS = ["maze_id", "modified_at"]


def _row(prefix: str, k: Column) -> Column:
    """The bytes of cell row ``k``: fewer at the end of a short file, null beyond it."""
    width, body = F.col(f"{prefix}width"), F.col(f"{prefix}n_body")
    before = k * width
    part = F.substring(F.col(f"{prefix}content"), (before + (HEADER_BYTES + 1)).cast("int"),
                       F.least(width, body - before).cast("int"))
    return F.when(before < body, part)


def _byte(cells: Column, k: Column) -> Column:
    """The value of byte ``k``, from 0; null past the end."""
    return F.when(k < F.length(cells), F.conv(F.hex(F.substring(cells, k + 1, F.lit(1))), 16, 10).cast("int"))


def maze_edits(files: DataFrame) -> DataFrame:
    """One row per cell that a version changed, added or removed against the version before.

    Versions without a sound header or without cells are passed over. ``old_border`` and
    ``old_role`` are null for added cells, ``new_border`` and ``new_role`` for removed ones.
    """
    sound = header_fields(files).where((F.col("n_body") > 0) & (F.col("width") > 0)).select(
        *KEYS, "width", "n_body", "content")
    # Versions are lined up without their contents; most mazes have one and go no further.
    order = Window.partitionBy("maze_id").orderBy("modified_at")
    pairs = distinct_files(sound.select(KEYS)).withColumn("previous_at", F.lag("modified_at").over(order)).where(
        "previous_at is not null")
    now = distinct_files(sound.join(pairs, KEYS))
    old = distinct_files(sound.join(pairs.select("maze_id", F.col("previous_at").alias("modified_at")), KEYS, "left_semi"))
    both = now.join(old.select("maze_id", F.col("modified_at").alias("previous_at"),
                               *[F.col(c).alias(f"old_{c}") for c in ("width", "n_body", "content")]),
                    ["maze_id", "previous_at"])

    height = F.greatest(F.ceil(F.col("n_body") / F.col("width")), F.ceil(F.col("old_n_body") / F.col("old_width")))
    rows = F.transform(F.sequence(F.lit(0).cast("long"), height - 1),
                       lambda k: F.struct(k.alias("row_idx"), _row("", k).alias("new"), _row("old_", k).alias("old")))
    changed = both.select(*KEYS, "previous_at", F.inline(F.filter(rows, lambda r: ~r.new.eqNullSafe(r.old))))
    length = F.greatest(F.length("new"), F.length("old"))
    cells = changed.select(*KEYS, "previous_at", "row_idx", "new", "old", F.explode(F.sequence(F.lit(0), length - 1)).alias("k"))
    cells = cells.select(*KEYS, "row_idx", F.col("k").cast("long").alias("col_idx"), "previous_at",
                         _byte(F.col("old"), F.col("k")).alias("old"), _byte(F.col("new"), F.col("k")).alias("new"))
    return cells.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *KEYS, "row_idx", "col_idx", "previous_at",
        *[expr.alias(f"{age}_{name}") for age in ("old", "new")
          for name, expr in (("border", F.col(age).bitwiseAND(F.lit(15))), ("role", F.shiftright(age, 4)))])
