"""Marker colour and radius for the net-flow map.

The colour scale runs blue (most negative) through white (zero) to red (most
positive), scaled separately on each side of zero. With ``u`` the position on
that scale and ``i = min(255, floor(256 * u))`` the colour is ``(2i, 2i, 255)``
below the middle and ``(255, 510 - 2i, 510 - 2i)`` from it on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_position(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Position of ``x`` on the two-sided scale, in [0, 1]; 0.5 at zero."""
    x, lo, hi = _col(x).cast("double"), _col(lo).cast("double"), _col(hi).cast("double")
    below = F.lit(0.5) * F.try_divide(x - lo, -lo)
    above = F.lit(0.5) + F.lit(0.5) * F.coalesce(F.try_divide(x, hi), F.lit(0.0))
    return F.when(x < 0, below).otherwise(above)


def marker_colour(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """Lower-case ``#rrggbb`` colour of net value ``x`` given the range ``lo``..``hi``."""
    i = F.least(F.lit(255), F.floor(F.lit(256.0) * marker_position(x, lo, hi))).cast("int")
    r = F.when(i < 128, 2 * i).otherwise(F.lit(255))
    g = F.when(i < 128, 2 * i).otherwise(510 - 2 * i)
    b = F.when(i < 128, F.lit(255)).otherwise(510 - 2 * i)
    return F.lower(F.format_string("#%02x%02x%02x", r, g, b))


def marker_radius(x: Column | str, cap: float = 10.0, base: float = 3.0) -> Column:
    """Marker radius ``min(cap, base + abs(x))``; null stays null."""
    c = _col(x).cast("double")
    return F.when(c.isNotNull(), F.least(F.lit(cap), F.lit(base) + F.abs(c)))
