"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(city_id: Column | str, n: Column | str) -> Column:
    """A unique ``bigint`` per (city, n): the city id in the high 32 bits.

    ``n`` is the observation's epoch second or the day number of a local
    date. Needs ``city_id >= 1`` and ``0 <= n < 2**32``; keys are computed
    row by row, so no global sort or sequence is needed.
    """
    c = F.col(city_id) if isinstance(city_id, str) else city_id
    v = F.col(n) if isinstance(n, str) else n
    return F.shiftleft(c.cast("long"), 32) + v.cast("long")
