"""Key and reference checks that Parquet tables cannot declare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Keys that are null or occur more than once, with their row count.

    An aggregate with map-side combining, so a key repeated across a third
    of the table is counted inside each task first. Empty for a valid key.
    """
    ks = [keys] if isinstance(keys, str) else list(keys)
    any_null = F.greatest(*[F.col(k).isNull() for k in ks]) if len(ks) > 1 else F.col(ks[0]).isNull()
    return (
        df.groupBy(*ks)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | any_null)
    )


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-null reference has no parent row.

    A null reference is not an orphan, as with a SQL foreign key.
    """
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(key).isNotNull()).join(
        parents, F.col(key) == F.col("_parent_key"), "left_anti"
    )


def missing_references(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``missing_id`` and ``orphans``: each non-null ``key`` without a parent, and how many rows hold it.

    Rows are counted by key before the join, so that a frequent key is one row there.
    """
    counted = child.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("missing_id")).agg(F.count("*").alias("orphans"))
    return counted.join(parent.select(F.col(parent_key).alias("missing_id")), "missing_id", "left_anti")
