"""The warehouse on Parquet.

A Parquet path can't be overwritten while it is read, so every table is a folder
of versions (``v000001``, ...), and readers take the newest one that has a
``_SUCCESS`` marker. Replacing or resetting a table writes a new version.
Histories are appended to within their version and partitioned by date, so that
publish runs read only the days they need. Loads are idempotent: rerunning one
after a failure adds only what is still missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteomart.functions import epoch_to_utc, local_date
from meteomart.operators.payloads import conform
from meteomart.schemas import TABLES
from meteomart.sources import fs

def partition_date(name: str) -> Column:
    """A derived partition column of the histories. ``datetime_utc`` may be null where the epoch seconds aren't."""
    return local_date(epoch_to_utc("datetime_unix") if name == "utc_date" else F.col("datetime_local"))


#: Superseded versions that ``Warehouse.clean`` leaves, so that readers of the last loads can finish.
KEEP_VERSIONS = 2

#: Versions written by this process, the only ones that it may remove.
_written: set[str] = set()


class Warehouse:
    """The tables of the warehouse under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- reading ---------------------------------------------------------
    def schema(self, name: str) -> T.StructType:
        return TABLES[name][0]

    def partition(self, name: str) -> str | None:
        return TABLES[name][2]

    def full_schema(self, name: str) -> T.StructType:
        """The columns of a table and its partition column."""
        schema, part = self.schema(name), self.partition(name)
        return schema if part is None or part in schema.fieldNames() else T.StructType(schema.fields + [T.StructField(part, T.DateType())])

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self.path(name)
        return [
            v
            for v in fs.child_dirs(self.spark, base)
            if v.startswith("v") and fs.exists(self.spark, f"{base}/{v}/_SUCCESS")
        ]

    def read(self, name: str) -> DataFrame:
        """Scans the newest version of a table; a table never written reads as empty."""
        found, schema = self.versions(name), self.full_schema(name)
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{found[-1]}").select(*schema.fieldNames())

    # -- writing ---------------------------------------------------------
    def _write(self, df: DataFrame, name: str, path: str, mode: str) -> None:
        """Writes rows; those of a history go to few files a date, however many tasks hold them."""
        part, out = self.partition(name), conform(df, self.schema(name))
        if part is None:
            out.write.mode(mode).parquet(path)
            return
        if part not in out.columns:
            out = out.withColumn(part, partition_date(part))
        out.hint("rebalance", part).write.mode(mode).partitionBy(part).parquet(path)

    def replace(self, df: DataFrame, name: str) -> str:
        """Replaces a table's content by a new version, and returns its path."""
        existing = fs.child_dirs(self.spark, self.path(name))
        last = max([int(v[1:]) for v in existing if v.startswith("v") and v[1:].isdigit()] + [0])
        path = f"{self.path(name)}/v{last + 1:06d}"
        self._write(df, name, path, "errorifexists")
        _written.add(path)
        return path

    def append(self, df: DataFrame, name: str) -> None:
        """Appends rows to the newest version of a history."""
        found = self.versions(name)
        if not found:
            self.replace(df, name)
        else:
            self._write(df, name, f"{self.path(name)}/{found[-1]}", "append")

    def init_tables(self) -> None:
        """Creates every table that doesn't exist yet, empty and typed. Existing tables are left as they are."""
        for name in TABLES:
            if not self.versions(name):
                self.reset([name])

    def reset(self, names: Sequence[str] = tuple(TABLES)) -> None:
        """Empties tables. Readers that opened them before still see the old rows."""
        for name in names:
            self.replace(self.spark.createDataFrame([], self.schema(name)), name)

    def compact(self, name: str) -> str:
        """Rewrites a history, so that each date is in files of the usual size again after many small loads."""
        return self.replace(self.read(name), name)

    def superseded(self, name: str, keep: int = KEEP_VERSIONS) -> list[str]:
        """Paths of the versions that more than ``keep`` newer ones follow."""
        return [f"{self.path(name)}/{v}" for v in self.versions(name)[: -keep - 1]]

    def clean(self, names: Sequence[str] = tuple(TABLES), keep: int = KEEP_VERSIONS) -> list[str]:
        """Removes superseded versions that this process wrote, and returns the paths of all others.

        A reader has time until ``keep`` newer versions follow the one it reads.
        """
        left = []
        for path in [p for name in names for p in self.superseded(name, keep)]:
            if path in _written:
                fs.remove_dir(self.spark, path)
                _written.remove(path)
            else:
                left.append(path)
        return left
