"""Writing intermediate tables to the shared work folder, and sending small ones to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridfit.session import stage as staged

__all__ = ["broadcast_if_small", "looked_up", "staged"]

#: Up to this many rows of a few numbers each are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 4_000_000


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcasting if it has at most ``rows`` rows."""
    return F.broadcast(frame) if frame.count() <= rows else frame


#: Rows and list entries that ``looked_up`` sends to every task.
LOOKED_UP = 1_000_000


def looked_up(frame: DataFrame, entries: str | None = None) -> DataFrame:
    """Prepare a stored table for being joined to much larger rows, which are never sorted for it.

    It is sent to every task if it is small, with each entry of the list column ``entries`` counted
    like a row; otherwise both sides are shuffled, and a task holds its share of this table.
    """
    size = F.count("*") + (F.coalesce(F.sum(F.size(entries)), F.lit(0)) if entries else F.lit(0))
    return F.broadcast(frame) if frame.agg(size).first()[0] <= LOOKED_UP else frame.hint("shuffle_hash")
