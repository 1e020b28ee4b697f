"""Lines that many documents share, in an index that takes in and gives up documents.

Each line is known by a 128-bit hash of its key, and hashes are dealt to shards.
A shard's cuckoo filter holds the keys of all its lines, so that most lines of a
new delivery are known to be new without a look at the older ones. Only keys that
the filter knows are counted again in the exact table of references (one row for
each document and key). Removed documents give up their references, and their
filter entries where no other document has the line, which undoes their insertion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import join_unique, written
from meteomart.llm.cuckoo import CuckooFilter
from meteomart.session import scratch_root
from meteomart.sources import fs

#: Shorter lines are left alone.
MIN_CHARACTERS = 20
#: Documents that must have a line before it counts as repeated.
MIN_DOCUMENTS = 3
#: Parts in which a whole table is taken in.
DELIVERIES = 2

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """The 128-bit hash of a line without outer white space and with A-Z lower-cased; None if it is too short."""
    key = line.strip(WHITE_SPACE).lower()
    if len(key) < MIN_CHARACTERS or not key.isascii() and len(key.decode(errors="replace")) < MIN_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(key)


def line_references(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``shard``, ``key`` and ``doc_id`` once for each document and long line. Rows without an id have none."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, data in zip(*(c.to_pylist() for c in batch.columns)):
                own = set(map(line_key, data.split(b"\n"))) - {None}
                keys += own
                ids += [doc_id] * len(own)
            parts = _hashes(keys, 1) % np.uint64(shards)
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["shard", "key", "doc_id"])

    rows = docs.where(F.col(id_column).isNotNull() & F.col(text).isNotNull())
    return rows.select(F.col(id_column).cast("bigint"), F.col(text).cast("binary")).mapInArrow(each, "shard int, key binary, doc_id bigint")


def _hashes(keys: list[bytes], half: int) -> np.ndarray:
    """The first (0) or second (1) 64 bits of each key."""
    return np.frombuffer(b"".join(keys), dtype="<u8")[half::2]


def _shard_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, list[bytes]]]:
    """The rows of a partition in order: the head of a shard where one begins, and the keys that follow it."""
    for batch in batches:
        keys = batch.column("key").to_pylist()
        heads = np.flatnonzero(batch.column("key").is_null().to_numpy(zero_copy_only=False)).tolist()
        if keys and (not heads or heads[0] > 0):
            yield None, keys[: heads[0] if heads else None]
        for start, end in zip(heads, [*heads[1:], len(keys)]):
            yield batch.slice(start, 1).to_pylist()[0], keys[start + 1 : end]


def _opened(head: dict) -> CuckooFilter:
    return CuckooFilter.from_bytes(head["filter"]) if head["filter"] else CuckooFilter.for_entries(head["entries"])


def _known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that the filter of their shard knows."""
    own = None
    for head, keys in _shard_parts(batches):
        own = _opened(head) if head else own
        if keys:
            hit = np.flatnonzero(own.contains(_hashes(keys, 0)))
            yield pa.RecordBatch.from_arrays([pa.array([keys[k] for k in hit], pa.binary())], ["key"])


def _changed(remove: bool):
    """The filters after all keys of their shard are added or removed."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard = None, None

        def row() -> pa.RecordBatch:
            columns = [pa.array([shard], pa.int32()), pa.array([own.to_bytes()], pa.binary()), pa.array([own.room()], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["shard", "filter", "room"])

        for head, keys in _shard_parts(batches):
            if head:
                if own:
                    yield row()
                own, shard = _opened(head), head["shard"]
            if keys:
                (own.remove if remove else own.add)(_hashes(keys, 0))
        if own:
            yield row()

    return each


class LineIndex:
    """The lines of a changing set of documents, as tables in the folder ``path``.

    ``references`` has a row for each document and line that is or was in the
    index, ``removed`` the documents given up, ``repeated`` the exact count and
    largest document of each line that several documents have, and ``filters``
    one filter a shard. The number of shards is fixed when an index is made.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int | None = None):
        self.spark, self.path = spark, path
        self.shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.steps = 0
        self.current: dict[str, str] = {}

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        """A new version of a table; the one that it replaces is removed."""
        path = f"{self.path}/{name}-{self.steps:05d}"
        df.write.parquet(path)
        old, self.current[name] = self.current.get(name), path
        if old:
            fs.remove_dir(self.spark, old)
        return self._read(name)

    def _read(self, name: str) -> DataFrame:
        schema = {"filters": "shard int, filter binary, room bigint", "repeated": "key binary, documents bigint, largest bigint"}[name]
        return self.spark.read.schema(schema).parquet(self.current[name]) if name in self.current else self.spark.createDataFrame([], schema)

    def references(self) -> DataFrame:
        """``key`` and ``doc_id`` of all documents in the index."""
        if not self.steps:
            return self.spark.createDataFrame([], "step int, shard int, key binary, doc_id bigint")
        rows = self.spark.read.schema("shard int, key binary, doc_id bigint, step int").parquet(f"{self.path}/references")
        if not fs.exists(self.spark, f"{self.path}/removed"):
            return rows
        gone = self.spark.read.schema("doc_id bigint, step int").parquet(f"{self.path}/removed")
        gone = gone.groupBy("doc_id").agg(F.max("step").alias("gone_at"))
        return rows.join(gone, "doc_id", "left").where(F.col("gone_at").isNull() | (F.col("step") > F.col("gone_at"))).drop("gone_at")

    def _count(self, keys: DataFrame) -> DataFrame:
        """The exact ``documents`` and ``largest`` of the given keys, each given once."""
        marked = join_unique(self.references(), keys.select("key", F.lit(True).alias("wanted")), "key").where("wanted")
        return marked.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("largest"))

    def _with_filters(self, keys: DataFrame, filters: DataFrame) -> DataFrame:
        """Keys behind the filter of their shard, shard by shard."""
        sizes = keys.groupBy("shard").agg(F.count("*").alias("entries"))
        heads = sizes.join(filters.select("shard", "filter"), "shard", "full").select("shard", "filter", F.coalesce("entries", F.lit(0)).alias("entries"))
        rows = heads.unionByName(keys.select("shard", "key"), allowMissingColumns=True)
        return rows.repartitionById(self.shards, F.col("shard")).sortWithinPartitions("shard", F.col("key").isNotNull())

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> None:
        """Take in documents that the index doesn't have. Rows that share an id are one document."""
        self.insert_references(line_references(docs, self.shards, id_column, text))

    def insert_references(self, references: DataFrame) -> None:
        """Take in documents by their ``line_references``."""
        earlier = self.current.get("filters")
        self.steps += 1
        path = f"{self.path}/references/step={self.steps}"
        references.select("shard", "key", "doc_id").distinct().write.parquet(path)
        own = self.spark.read.schema("shard int, key binary, doc_id bigint").parquet(path)
        keys = written(own.groupBy("shard", "key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("largest")), "line-keys")
        if not earlier:
            self._write("repeated", keys.where("documents > 1").select("key", "documents", "largest"))
            self._write("filters", self._with_filters(keys, self._read("filters")).mapInArrow(_changed(False), "shard int, filter binary, room bigint"))
            return

        filters = self._read("filters")
        known = written(self._with_filters(keys, filters).mapInArrow(_known, "key binary"), "known-lines")
        counted = written(self._count(known), "counted-lines")
        fresh = keys.join(known, "key", "left_anti")
        repeated = self._read("repeated").join(counted, "key", "left_anti")
        for more in (counted, fresh.select("key", "documents", "largest")):
            repeated = repeated.unionByName(more.where("documents > 1"))
        self._write("repeated", repeated)

        # A key that the filter took for another has no earlier reference.
        mistaken = keys.join(counted.select("key", F.col("documents").alias("in_all")), "key").where("documents = in_all")
        new = fresh.select("shard", "key").unionByName(mistaken.select("shard", "key"))
        full = new.groupBy("shard").count().join(filters.select("shard", "room"), "shard").where("count > room").limit(1).count()
        if full:
            new, filters = self.references().select("shard", "key").distinct(), filters.limit(0)
        self._write("filters", self._with_filters(new, filters).mapInArrow(_changed(False), "shard int, filter binary, room bigint"))

    def remove(self, ids: DataFrame, id_column: str = "doc_id") -> None:
        """Give up the documents with the given ids; those that the index doesn't have are ignored."""
        ids = ids.select(F.col(id_column).cast("bigint").alias("doc_id")).where(F.col("doc_id").isNotNull()).distinct()
        lost = written(self.references().join(ids, "doc_id", "left_semi").select("shard", "key").distinct(), "lost-lines")
        written_ids = written(ids, "removed-ids")
        self.steps += 1
        written_ids.write.parquet(f"{self.path}/removed/step={self.steps}")
        counted = written(self._count(lost), "counted-lines")
        self._write("repeated", self._read("repeated").join(lost, "key", "left_anti").unionByName(counted.where("documents > 1")))
        gone = lost.join(counted, "key", "left_anti")
        self._write("filters", self._with_filters(gone, self._read("filters")).mapInArrow(_changed(True), "shard int, filter binary, room bigint"))

    def dropped_lines(self, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
        """``doc_id`` and ``keys``: the lines that each document loses.

        These are the lines of at least ``min_documents`` documents, except in the one with the largest id.
        """
        common = self._read("repeated").where(F.col("documents") >= min_documents).select("key", "largest")
        return join_unique(self.references(), common, "key").where("doc_id < largest").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def without_lines(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text: ``doc_id``, ``kept`` (UTF-8), ``n_lines`` before and ``n_dropped``.

    A null text is one empty line. Rows without an id keep all lines.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 512):
                kept, before, gone = [], [], []
                texts, keys = (batch.column(c).slice(k, 512).to_pylist() for c in (1, 2))
                for data, drop in zip(texts, keys):
                    data = data or b""
                    n = left = data.count(b"\n") + 1
                    if drop:
                        drop = set(drop)
                        lines = [x for x in data.split(b"\n") if line_key(x) not in drop]
                        data, left = b"\n".join(lines), len(lines)
                    kept.append(data)
                    before.append(n)
                    gone.append(n - left)
                columns = [batch.column(0).slice(k, 512), pa.array(kept, pa.binary()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_lines", "n_dropped"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text")).join(dropped, "doc_id", "left")
    return rows.select("doc_id", "text", "keys").mapInArrow(each, "doc_id bigint, kept binary, n_lines bigint, n_dropped bigint")


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, those it loses as repeated, and the checksum of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    index = LineIndex(spark, scratch_root(spark, "line-index"))
    references = written(line_references(docs, index.shards), "line-references")
    for k in range(DELIVERIES):
        index.insert_references(references.where(F.pmod(F.xxhash64("doc_id"), F.lit(DELIVERIES)) == k))
    left = without_lines(docs, written(index.dropped_lines(), "dropped-lines"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
