"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import free_name, join_counted, join_unique, written
from meteomart.llm.graph import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

#: Widths of the blocks a fingerprint is cut into. Fingerprints that differ in
#: at most four bits agree on at least two of the six blocks.
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Entries under one parent of the index.
FAN_OUT = 16
#: A larger bucket is cut, and each pair of its pieces is searched as a bucket of its own.
BUCKET_ROWS = 20_000
#: Pairs of index nodes compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20
#: Words of 64 bits in the filter of ids that need a decision; it is broadcast and never grows.
FILTER_WORDS = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased. A text of fewer words is a single shingle. A bit is
    set if more than half of the shingles' hashes have it.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = zip(*[found[k:] for k in range(shingle_words)]) if len(found) >= shingle_words else [found]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(r), SEED) for r in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(each, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_column)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Where each code stands in the Gray sequence, whose neighbours differ in one bit."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; a label is the smallest member's index."""
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(nearer := labels[labels], labels):
            labels[:] = nearer


def link_within(codes: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each code the index of the first code it reaches by steps of at most ``max_bits`` differing bits.

    ``codes`` are in Gray order. Each level of the index has one node for
    ``FAN_OUT`` neighbours below it, with the bits they share. Pairs of nodes
    are compared from the top: the shared bits in which two nodes differ
    are a lower bound for all codes beneath, so most pairs are dropped whole;
    if even all other bits together can't exceed the limit, the groups are
    joined whole. Groups that are already joined aren't looked at again.
    """
    everything = np.uint64(0xFFFFFFFFFFFFFFFF)
    levels = [(codes, np.full(len(codes), everything))]
    while len(levels[-1][0]) > FAN_OUT:
        value, shared = levels[-1]
        starts = np.arange(0, len(value), FAN_OUT)
        first = np.repeat(value[starts], np.diff(np.append(starts, len(value))))
        differ = np.bitwise_or.reduceat((value ^ first) | ~shared, starts)
        levels.append((value[starts] & ~differ, ~differ))
    labels = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    a, b = np.triu_indices(len(top))
    todo = [(len(levels) - 1, a, b)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        value, shared = levels[level]
        common = shared[a] & shared[b]
        least = np.bitwise_count((value[a] ^ value[b]) & common).astype(np.int64)
        near = least <= max_bits
        a, b, most = a[near], b[near], (least + np.bitwise_count(~common))[near]
        width = FAN_OUT**level
        if level == 0:
            _merge(labels, a, b)
            continue
        whole = most <= max_bits
        for x in (a[whole], b[whole]):
            members = (x[:, None] * width + np.arange(width)).clip(max=len(codes) - 1)
            members = np.minimum(members, ((x + 1) * width - 1).clip(max=len(codes) - 1)[:, None])
            _merge(labels, np.repeat(x * width, width), members.ravel())
        _merge(labels, a[whole] * width, b[whole] * width)
        starts = np.arange(0, len(codes), width)
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        open_ = ~whole & ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
        a, b = a[open_], b[open_]
        step = max(1, PAIRS_AT_ONCE // FAN_OUT**2)
        below = len(levels[level - 1][0])
        i, j = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        for k in range(0, len(a), step):
            x = (a[k : k + step, None] * FAN_OUT + i).ravel()
            y = (b[k : k + step, None] * FAN_OUT + j).ravel()
            keep = (x <= y) & (y < below)
            todo.append((level - 1, x[keep], y[keep]))
    return labels


def _search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each bucket of a partition that is ordered by bucket; at most one for each of its codes."""

    def search(buckets: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        ends = np.flatnonzero(np.append(buckets[1:] != buckets[:-1], True)) + 1
        starts = np.append(0, ends[:-1])
        pairs = ends - starts == 2
        a, b = codes[starts[pairs]], codes[starts[pairs] + 1]
        near = np.bitwise_count(a ^ b) <= MAX_BITS
        out = [(a[near], b[near])]
        for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            own = codes[s:e]
            own = own[np.argsort(gray_rank(own), kind="stable")]
            labels = link_within(own)
            linked = labels != np.arange(len(own))
            out.append((own[linked], own[labels[linked]]))
        a, b = (np.concatenate([x[k] for x in out]).view(np.int64) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    left = None
    for batch in batches:
        buckets, codes = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if left is not None:
            buckets, codes = np.append(left[0], buckets), np.append(left[1], codes)
        if not len(buckets):
            continue
        last = np.searchsorted(buckets, buckets[-1])
        left = buckets[last:], codes[last:]
        if last:
            yield search(buckets[:last], codes[:last])
    if left is not None:
        yield search(*left)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``MAX_BITS`` of each other.

    The upper nodes of the index are the values of two of the six blocks;
    each fingerprint stands under every pair of blocks, so that close ones
    meet at least once. Buckets are searched in Gray order, and give a
    spanning set of links rather than all pairs.
    """
    at, masks = 0, []
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << at)
        at += width
    signed = lambda mask: int(np.array([mask], dtype=np.uint64).view(np.int64)[0])
    keys = [
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))))
        for n, (x, y) in enumerate(combinations(masks, 2))
    ]
    placed = prints.select("fingerprint").distinct().select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint")
    large = placed.groupBy("bucket").count().where(F.col("count") > BUCKET_ROWS)
    pieces = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.hash("fingerprint"), F.col("pieces"))
    split = (
        placed.join(large.select("bucket", pieces.alias("pieces")), "bucket")
        .select("bucket", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint")
    )
    whole = placed.join(large, "bucket", "left_anti")
    return whole.unionByName(split).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_search_buckets, "a bigint, b bigint")


def duplicate_groups(prints: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``prints`` with ``root``, a fingerprint that names the group, and ``component_id``, the smallest id in it.

    A group is all rows reachable from each other by near fingerprints.

    ``prints`` is a written table of ``id_column`` and ``fingerprint``. Rows
    without an id take part and get the id of their group, which is null
    only if no row of the group has one.
    """
    roots = written(connected_components(near_links(prints)), "roots")
    smallest = prints.groupBy("fingerprint").agg(F.min(id_column).alias("component_id"))
    rooted = written(
        smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")),
        "rooted",
    )
    groups = rooted.groupBy("root").agg(F.min("component_id").alias("component_id"), F.count("*").alias("rows"))
    grouped = join_counted(rooted.select("fingerprint", "root"), groups, "root", "rows", rooted.count())
    return join_unique(prints, written(grouped, "groups"), "fingerprint")


def split_by_filter(df: DataFrame, column: str, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` is surely none of ``keys``, and all others.

    A hash gives each key one of ``FILTER_WORDS`` * 64 bits. Only these bits are
    broadcast, however many keys there are, and so the first rows stay where
    they are. With far more keys than bits, most rows are among the others.
    """
    def place(value: Column) -> tuple[Column, Column]:
        code = F.xxhash64(value)
        return F.pmod(code, F.lit(FILTER_WORDS)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")

    shift = lambda name, value, by: F.call_function(name, value, by)
    at, mask = free_name(df, "filter_word"), free_name(df, "filter_bits")
    word, bit = place(F.col(key))
    bits = keys.select(word.alias(at), shift("shiftleft", F.lit(1).cast("bigint"), bit).alias(mask)).groupBy(at).agg(F.bit_or(mask).alias(mask))
    word, bit = place(F.col(column))
    marked = df.join(F.broadcast(written(bits, "filter")), word == F.col(at), "left")
    hit = F.coalesce(shift("shiftrightunsigned", F.col(mask), bit).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    return marked.where(~hit).select(*df.columns), marked.where(hit).select(*df.columns)


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their near-duplicate group; columns as they were.

    Rows that share an id are one document, of which one row stays. Rows without
    an id stay only if their whole group has none, and then one of them.
    """
    prints = written(with_fingerprint(docs, id_column, text), "fingerprints")
    grouped = duplicate_groups(prints, id_column)
    own = F.col(id_column)
    ids = grouped.where(own.isNotNull()).groupBy(own.alias(key := free_name(docs, "own_id"))).agg(
        F.count("*").alias("_rows"), F.bool_or(own == F.col("component_id")).alias(stays := free_name(docs, "stays"))
    )
    unsettled = written(ids.where((F.col("_rows") > 1) | ~F.col(stays)).drop("_rows"), "unsettled")
    known = docs.where(own.isNotNull())
    settled, others = split_by_filter(known, id_column, unsettled, key)
    judged = others.join(unsettled, own == F.col(key), "left").where(F.coalesce(F.col(stays), F.lit(True))).drop(key, stays)
    named = settled.unionByName(judged.dropDuplicates([id_column]))

    code = free_name(docs, "fingerprint")
    chosen = written(grouped.where(F.col("component_id").isNull()).groupBy("root").agg(F.min("fingerprint").alias(code)).select(code), "chosen")
    of_text = F.pandas_udf(lambda texts: pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64)), "bigint")
    nameless = docs.where(F.col(id_column).isNull()).withColumn(code, of_text(F.col(text))).dropDuplicates([code])
    return named.unionByName(nameless.join(chosen, code, "left_semi").drop(code))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    grouped = duplicate_groups(written(with_fingerprint(docs), "fingerprints"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
