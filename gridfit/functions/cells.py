"""Column expressions over cell rows: wall bits, shapes, roles and the packed cell byte.

A wall set is a 4-bit mask. A cell byte keeps the role in the high nibble and the walls in
the low nibble. Every function here returns a ``Column`` and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall bit flags of the low nibble.
TOP, BOTTOM, LEFT, RIGHT = 1, 2, 4, 8
WALL_SIDES = (("top", TOP), ("bottom", BOTTOM), ("left", LEFT), ("right", RIGHT))

# Cell role codes and their names.
ROLE_NAMES = {0: "NONE", 1: "FIRE", 2: "BUSH", 3: "ENTRANCE", 4: "EXIT",
              5: "EXTERIOR", 6: "REWARD", 7: "WALL"}
ENTRANCE, EXIT = 3, 4
MAX_ROLE = 7

# Shape classes of a wall mask: two walls at a right angle, three walls, at most one wall.
# Masks 3, 12 and 15 (opposite walls, or all four) belong to none of them.
CORNER_MASKS = (5, 6, 9, 10)
DEAD_END_MASKS = (7, 11, 13, 14)
INTERSECTION_MASKS = (0, 1, 2, 4, 8)
NO_SHAPE_MASKS = (3, 12, 15)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_wall(border: Column | str, bit: int) -> Column:
    """True when ``bit`` is set; null for a null border. Negative masks use two's complement."""
    return _c(border).bitwiseAND(F.lit(bit)) != 0


def is_corner(border: Column | str = "border") -> Column:
    return _c(border).isin(*CORNER_MASKS)


def is_dead_end(border: Column | str = "border") -> Column:
    return _c(border).isin(*DEAD_END_MASKS)


def is_intersection(border: Column | str = "border") -> Column:
    return _c(border).isin(*INTERSECTION_MASKS)


def shape(border: Column | str = "border") -> Column:
    """'corner', 'dead_end', 'intersection' or 'none' for masks 0..15, null otherwise."""
    b = _c(border)
    return (F.when(b.isin(*CORNER_MASKS), "corner")
            .when(b.isin(*DEAD_END_MASKS), "dead_end")
            .when(b.isin(*INTERSECTION_MASKS), "intersection")
            .when(b.isin(*NO_SHAPE_MASKS), "none"))


def wall_count(border: Column | str = "border") -> Column:
    """Number of set wall bits of a mask in 0..15 (higher bits are not looked at)."""
    return F.bit_count(_c(border).bitwiseAND(F.lit(15)))


def role_name(role: Column | str = "role") -> Column:
    """Upper-case role name, null for codes outside 0..7."""
    mapping = F.create_map(*[x for k, v in ROLE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, _c(role))


def pack(role: Column | str = "role", border: Column | str = "border") -> Column:
    """Packed cell value role*16 + border, unclipped; null if either input is null."""
    return (_c(role) * 16 + _c(border)).cast("int")


def unpack_border(packed: Column | str = "packed") -> Column:
    return F.pmod(_c(packed), F.lit(16)).cast("int")


def unpack_role(packed: Column | str = "packed") -> Column:
    return F.shiftright(_c(packed), 4).cast("int")


def bad_value(border: Column | str = "border", role: Column | str = "role",
              coords: tuple[str, ...] = ("pos", "cell_idx", "row_idx", "col_idx")) -> Column:
    """True when a cell field is null, out of range, or a coordinate is negative."""
    b, r = _c(border), _c(role)
    cond = b.isNull() | r.isNull() | (b < 0) | (b > 15) | (r < 0) | (r > MAX_ROLE)
    for name in coords:
        cond = cond | F.coalesce(F.col(name) < 0, F.lit(True))
    return cond
