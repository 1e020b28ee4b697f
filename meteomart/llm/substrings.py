"""Remove long strings that the corpus holds more than once.

Every byte starts a string, so comparing all of them means moving several
times the corpus. Instead each string of ``LENGTH`` bytes is represented by
the spot in it whose surroundings have the lowest hash. Equal strings have
equal spots, so only strings whose spots agree are compared, and where long
stretches around a spot are equal, all their strings are settled at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import written

LENGTH = 400
#: Bytes from a spot on that lie in every string it represents.
CORE = 200
GRAM = 32
#: Starts of strings that are compared together where stretches differ.
PIECE = 16
PLACE = np.uint64((1 << 30) - 1)
_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo ``2 ** 64``."""
    bases = (_BASE, pow(_BASE, -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, b, dtype=np.uint64))) for b in bases)


class Hashes:
    """Hashes of any strings in a text, each from two sums."""

    def __init__(self, data: bytes):
        size = len(data)
        up, self.down = _powers(1 << max(16, size.bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * up[:size]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(29))


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of string starts that one spot represents: first and last start, the spot, hash of the spot's core,
    and hash of the whole stretch that these strings cover."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        return (*[np.empty(0, np.int64)] * 3, *[np.empty(0, np.uint64)] * 2)
    hashes = Hashes(data)
    at = np.arange(starts + LENGTH - CORE)
    low = (hashes.of(at, at + GRAM) & ~PLACE) | at.astype(np.uint64)
    width = 1
    while 2 * width <= LENGTH - CORE + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = LENGTH - CORE + 1 - width
    spot = (np.minimum(low[:starts], low[rest : rest + starts]) & PLACE).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(spot)) + 1)
    last = np.append(first[1:], starts) - 1
    spot = spot[first]
    shape = ((spot - first) * 1000 + last - first).astype(np.uint64) * np.uint64(_BASE)
    return first, last, spot, hashes.of(spot, spot + CORE), hashes.of(first, last + LENGTH) ^ shape


def pieces(data: bytes, spans: list[dict], width: int) -> tuple[np.ndarray, ...]:
    """The stretches ``spans`` in pieces of up to ``width`` starts, in the form of ``stretches``.

    Pieces are counted from the spot, so that equal strings lie in pieces with
    the same core: the bytes that all strings of a full piece have in common.
    """
    hashes = Hashes(data)
    sizes = [s["last"] - s["first"] + 1 for s in spans]
    at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
    spot = np.repeat([s["spot"] for s in spans], sizes)
    begin = spot + (at - spot) // width * width
    new = np.append(True, (np.diff(begin) != 0) | (np.diff(spot) != 0))
    first, begin = at[new], begin[new]
    last = at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
    shape = ((first - begin) * 1000 + last - first).astype(np.uint64) * np.uint64(_BASE)
    return first, last, spot[new], hashes.of(begin + width - 1, begin + LENGTH), hashes.of(first, last + LENGTH) ^ shape


RUNS = "key bigint, first bigint, last bigint, spot bigint, core bigint, whole bigint"


def _batch(key: int, runs: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(r).view(np.int64)) for r in runs]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(runs[0]), key, np.int64)), *columns], ["key", "first", "last", "spot", "core", "whole"])


def _compare(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all occur elsewhere; and of those that share only their core with others, one of each kind."""
    cores = runs.groupBy("core").agg(F.count("*").alias("times"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    cores = written(cores.where("times > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "cores")
    shared = written(runs.join(cores, "core").drop("core"), "shared")
    alike, mixed = shared.where("not mixed"), shared.where("mixed")
    wholes = mixed.groupBy("whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "first", "last", "spot")).alias("one"))
    wholes = written(wholes.select("whole", "times", "one.*"), "wholes")
    alike = alike.unionByName(mixed.join(wholes.where("times > 1").select("whole"), "whole", "left_semi"))
    return alike.select("key", "first", "last"), wholes


def repeated_starts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``key`` (a hash of the text) and ``spans``: first and last of the starts of strings that occur elsewhere too."""
    texts = docs.where(F.octet_length(text) >= LENGTH).select(F.xxhash64(text).alias("key"), F.col(text).cast("binary").alias("data"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, data in zip(b.column(0), b.column(1)):
                yield _batch(key.as_py(), stretches(data.as_py()))

    def split(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for key, data, spans in zip(b.column(0), b.column(1), b.column(2)):
                    yield _batch(key.as_py(), pieces(data.as_py(), spans.as_py(), width))

        return each

    settled, open_ = _compare(written(texts.mapInArrow(find, RUNS), "stretches"))
    # Stretches that share a core but differ somewhere are compared in pieces, and these string by string.
    for width in (PIECE, 1):
        spans = open_.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last", "spot"))).alias("spans"))
        # Copies of a text are dropped before they are moved.
        once = texts.dropDuplicates(["key"]).join(spans, "key")
        found, open_ = _compare(written(once.mapInArrow(split(width), RUNS), "pieces"))
        settled = settled.unionByName(found)
    return written(settled.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")), "spans")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text once all repeated strings of ``LENGTH`` bytes are cut out.

    Columns: ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept`` (binary, as a cut may part a character). Each place of
    a repeated string is cut, the first one too. A null text counts as empty;
    equal rows are repeats of each other.
    """
    spans = repeated_starts(docs, text)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"), F.xxhash64(text).alias("key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for data, found in zip(b.column(1), b.column(2).to_pylist()):
                data, keep, at, runs = data.as_py(), [], 0, 0
                end = -1
                for span in found or ():
                    if span["first"] > end:
                        keep.append(data[at : span["first"]])
                        runs += 1
                    end = max(end, span["last"] + LENGTH)
                    at = end
                keep.append(data[at:])
                left = b"".join(keep)
                out.append((len(data), len(data) - len(left), runs, left))
            numbers = [pa.array([o[k] for o in out], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([b.column(0), *numbers, pa.array([o[3] for o in out], pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, "key", "left").select("id", "data", "spans")
    return joined.mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is repeated, a digest of the rest, and the rest as text.

    The digest is of the exact bytes. In ``text``, U+FFFD stands for what a cut left of a character.
    """
    cut = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    rest = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), rest)
