"""What each of five text filters removes, in every order in which they may be applied.

The documents are read as a stream. Four filters judge a text alone; the fifth
fails texts that a document with a smaller id has too. State for each text holds
the smallest id so far and how its documents were counted. When a smaller id
arrives, that count is taken back and entered again as a failure of the fifth
filter, so the counters are right after every micro-batch, in whatever order
documents come. Texts are dealt to buckets by hash, and Spark keeps the state of
a bucket together, as a call for each single text costs far more than its work.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from meteomart.llm.common import written
from meteomart.session import scratch_root
from meteomart.sources import fs

#: The filters, as bits of a document's code: too short, repetitive, capitals, symbols, copy of an earlier text.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY, GOOD, TOXIC = FILTERS["E"], 32, 64

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))

#: Micro-batches in which a folder of files is read.
BATCHES = 4
#: Texts a task remembers while it adds up its copies, which bounds its memory.
REMEMBERED_TEXTS = 200_000

#: Buckets of text state for each shuffle partition.
BUCKETS = 16

_CHANGES = "bucket int, key binary, doc_id bigint, part string, code int, n bigint"


def failed_filters(text: bytes) -> int:
    """The bits of the first four filters that a UTF-8 text fails."""
    words = text.split()
    characters = len(text) if text.isascii() else len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        FILTERS["A"] * (len(words) < MIN_WORDS)
        | FILTERS["B"] * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        | FILTERS["C"] * (100 * capitals > MAX_CAPITAL_PERCENT * characters)
        | FILTERS["D"] * (len(text) != len(text.translate(None, SYMBOLS)))
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(2).to_pylist()
        keys = pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), keys, pa.array(map(failed_filters, texts), pa.int32())], ["doc_id", "part", "key", "code"])


class _Text:
    """The smallest id of a text's documents, and the documents that have it, by part and code."""

    def __init__(self, doc_id: int, first: Counter):
        self.doc_id, self.first = doc_id, first

    def enter(self, doc_id: int, part: str, code: int, n: int) -> Counter:
        """What ``n`` more documents change in the counters."""
        if doc_id > self.doc_id:
            return Counter({(part, code | COPY): n})
        change = Counter()
        if doc_id < self.doc_id:
            for (own, bits), count in self.first.items():
                change[own, bits] -= count
                change[own, bits | COPY] += count
            self.doc_id, self.first = doc_id, Counter()
        self.first[part, code] += n
        change[part, code] += n
        return change


def _added_up(buckets: int):
    """One row for the smallest id of each text in a task; its other copies are certain failures and only counted."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[bytes, _Text] = {}
        certain: Counter = Counter()

        def put_out() -> pa.RecordBatch:
            rows = [(int.from_bytes(key[:4]) % buckets, key, t.doc_id, part, code, n) for key, t in texts.items() for (part, code), n in t.first.items()]
            for t in texts.values():
                certain.subtract(t.first)
            rows += [(k % buckets, None, 0, part, code, n) for k, ((part, code), n) in enumerate(certain.items()) if n]
            texts.clear()
            certain.clear()
            types = [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "key", "doc_id", "part", "code", "n"])

        for batch in batches:
            for doc_id, part, key, code in zip(*(c.to_pylist() for c in batch.columns)):
                if doc_id is None:
                    certain[part, code] += 1
                    continue
                own = texts.get(key)
                if own is None:
                    own = texts[key] = _Text(doc_id, Counter())
                certain.update(own.enter(doc_id, part, code, 1))
            if len(texts) >= REMEMBERED_TEXTS:
                yield put_out()
        yield put_out()

    return each


def _corrected(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new documents of a bucket's texts, taking back what smaller ids make wrong."""
    texts: dict[bytes, tuple[int, Counter]] = pickle.loads(state.get[0]) if state.exists else {}
    change: Counter = Counter()
    for frame in frames:
        for key, doc_id, part, code, n in frame[["key", "doc_id", "part", "code", "n"]].astype(object).itertuples(index=False):
            if key is None:
                change[part, code] += n
                continue
            text = _Text(*texts.get(key, (doc_id, Counter())))
            change.update(text.enter(doc_id, part, code, n))
            texts[key] = text.doc_id, text.first
    state.update((pickle.dumps(texts),))
    rows = [(part, code, n) for (part, code), n in change.items() if n]
    yield pd.DataFrame(rows, columns=["part", "code", "n"])


def count_failures(docs: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Documents by ``part`` (their source) and ``code``, the bits of the filters they fail and of their labels.

    ``docs`` is a stream with ``doc_id``, ``text`` and ``source``; nulls of the
    latter two count as empty. Rows without an id are no copies and have none.
    Rows that share an id are counted each, and aren't copies of each other.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Each micro-batch leaves
    its changes in a folder of its own under ``path``, so one that is run again
    after a failure counts once.
    """
    spark = labels.sparkSession
    buckets = BUCKETS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = labels.groupBy("doc_id").agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("marks")
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    judged = rows.mapInArrow(_judged, "doc_id bigint, part string, key binary, code int")
    judged = judged.join(written(marks, "label-marks"), "doc_id", "left").select("doc_id", "part", "key", (F.col("code") + F.coalesce("marks", F.lit(0))).cast("int").alias("code"))
    changes = judged.mapInArrow(_added_up(buckets), _CHANGES).groupBy("bucket").applyInPandasWithState(
        _corrected, "part string, code int, n bigint", "texts binary", "update", GroupStateTimeout.NoTimeout
    )

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy("part", "code").agg(F.sum("n").alias("n")).coalesce(1).write.mode("overwrite").parquet(f"{path}/changes/batch={number}")

    query = changes.writeStream.foreachBatch(keep).outputMode("update").option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    schema = "part string, code int, n bigint"
    found = spark.read.schema(schema).parquet(f"{path}/changes") if fs.exists(spark, f"{path}/changes") else spark.createDataFrame([], schema)
    return found.groupBy("part", "code").agg(F.sum("n").alias("n")).where("n > 0")


def filter_steps(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of all orders of the filters, from ``count_failures``.

    A step depends only on the filters before it, so documents are added up for
    the 80 pairs of a filter and a set of earlier ones, and each pair then
    stands in all orders that have it.
    """
    steps = []
    for order in permutations(FILTERS):
        for k, name in enumerate(order):
            steps.append(("".join(order), k + 1, sum(FILTERS[f] for f in order[:k]), FILTERS[name]))
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    pairs = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(own).alias("own")) for before, own in sorted({s[2:] for s in steps})])

    code, own, before = F.col("code"), F.col("own"), F.col("before")
    fails, gone = code.bitwiseAND(own) > 0, code.bitwiseAND(before) > 0
    failed = code.bitwiseAND(F.lit(sum(FILTERS.values())))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    sums = counts.select("part", "code", "n", F.explode(pairs).alias("pair")).select("part", "code", "n", "pair.*").groupBy("part", "before", "own").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(failed == own).alias("unique_fails"),
        total(fails & ~gone & (code.bitwiseAND(F.lit(GOOD)) > 0)).alias("good_lost"),
        total(fails & ~gone & (code.bitwiseAND(F.lit(TOXIC)) > 0)).alias("toxic_lost"),
    )
    return sums.join(F.broadcast(orders), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def document_filters(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all five filters over the ``documents`` table, read in a few micro-batches."""
    table = f"{tables}/documents.parquet"
    known = spark.read.parquet(table)
    files = math.ceil(len(known.inputFiles()) / BATCHES)
    reader = spark.readStream.schema(known.schema).option("maxFilesPerTrigger", max(1, files))
    docs = reader.parquet(table) if fs.is_dir(spark, table) else reader.option("pathGlobFilter", "documents.parquet").parquet(tables)
    counts = count_failures(docs, spark.read.parquet(f"{tables}/labels.parquet"), scratch_root(spark, "filter-audit"))
    return filter_steps(written(counts, "filter-counts"))
