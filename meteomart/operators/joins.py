"""Joins to dimensions, with a broadcast only behind a checked row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension up to this many rows is broadcast; beyond it the join is a
# shuffle join and adaptive execution may still broadcast at run time.
BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``.

    The count is added up from the tasks' own counts.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def with_city(facts: DataFrame, cities: DataFrame, cols: list[str], key: str = "city_id") -> DataFrame:
    """Inner join that attaches ``cols`` of the city dimension."""
    dim = cities.select(key, *cols)
    return facts.join(bounded_broadcast(dim), key, "inner")
