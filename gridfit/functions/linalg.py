"""Column expressions for linear models over ``features ARRAY<DOUBLE>``.

Dot products against fixed parameter vectors are unrolled into plain arithmetic, which
stays inside whole-stage codegen (higher-order array functions are interpreted).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature(j: int, features: str = "features") -> Column:
    return F.col(features).getItem(j)


def dot_literal(theta: Sequence[float], features: str = "features") -> Column:
    """``theta . features`` for a fixed vector ``theta``."""
    expr = F.lit(0.0)
    for j, t in enumerate(theta):
        expr = expr + F.lit(float(t)) * feature(j, features)
    return expr


def all_finite(arr: Column | str) -> Column:
    """True when every element is non-null and finite."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def is_finite(c: Column | str) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
