"""Exact decimal aggregates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_mean(c: Column | str, scale: int = 4) -> Column:
    """Mean of a decimal column rounded half away from zero to ``scale`` places.

    Computed from the exact sum and count with integer division, so the
    rounding is exact for any group size (``avg`` rounds to scale 8 first).
    Nulls are ignored; a group of nulls gives null. Both parts are ordinary
    aggregates, so Spark combines them map-side before the shuffle.
    """
    col = F.col(c) if isinstance(c, str) else c
    units = (F.sum(col) * F.lit(10**scale)).cast("long")
    n = F.count(col)
    q = F.call_function("div", F.abs(units) * 2 + n, n * 2)
    signed = F.when(units < 0, -q).otherwise(q)
    step = F.lit(Decimal(1).scaleb(-scale))
    return (signed.cast("decimal(20,0)") * step).cast(f"decimal({6 + scale},{scale})")
