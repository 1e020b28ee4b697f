"""Helpers shared by the text operators: words, intermediate tables, skewed joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.session import scratch_root

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"

#: A key is hot when it holds more than one in so many rows, so there are never more hot keys than this.
HOT_SHARE = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: its longest runs without ASCII white space. Null and blank texts have none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, WORD_GAP)))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    path = scratch_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_unique(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join of ``left`` with ``right``, which holds each ``key`` once.

    Keys with more than one in ``HOT_SHARE`` of the left rows number fewer
    than ``HOT_SHARE``, so their right rows are broadcast and the left rows
    stay where they are; only the other rows are shuffled. ``left`` is read
    three times and should be a written table.
    """
    total = left.count()
    hot = left.groupBy(key).count().where(F.col("count") * HOT_SHARE > total).select(key)
    hot_keys = [r[0] for r in hot.collect() if r[0] is not None]
    if not hot_keys:
        return left.join(right, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot_keys), F.lit(False))
    few = F.broadcast(right.where(is_hot))
    return left.where(~is_hot).join(right.where(~is_hot), key, "left").unionByName(left.where(is_hot).join(few, key, "left"))


def join_counted(left: DataFrame, right: DataFrame, key: str, rows: str, total: int) -> DataFrame:
    """Inner join of ``left`` with ``right``, which holds each ``key`` once and in ``rows`` how many left rows have it.

    As in ``join_unique``, keys with more than one in ``HOT_SHARE`` of the
    ``total`` left rows are broadcast, and their left rows stay where they are.
    """
    is_hot = F.col(rows) * HOT_SHARE > total
    hot, others = F.broadcast(right.where(is_hot).drop(rows)), right.where(~is_hot).drop(rows)
    return left.join(hot, key).unionByName(left.join(F.broadcast(right.where(is_hot).select(key)), key, "left_anti").join(others, key))
