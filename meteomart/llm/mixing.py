"""Mix documents from several sources to target weights."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.llm.common import free_name, let, words, written

BLOCK_WORDS = 128
#: Blocks in an output shard, which is one file of about 100 MB.
SHARD_SLOTS = 1 << 17
MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Documents of a source whose words are counted up together.
BUCKET_ROWS = 500
SEED = 20


@dataclass(frozen=True)
class Share:
    """What a source has and what the mix takes from it, in words; blocks it has, and slots that they fill."""

    source: str | None
    size: int
    target: float
    blocks: int
    slots: int


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS) -> list[Share]:
    """Targets of all sources, which add up to all their words.

    Sources in code point order, without a name last, take ``weights`` in
    turn. A target stops at ``MAX_REPEATS`` times the source's size, and the
    others share what is left over by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target = {s: 0.0 for s in order}
    left, open_ = float(sum(sizes.values())), set(order)
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        full = {s for s in open_ if weight[s] / total * left > MAX_REPEATS * sizes[s]}
        for s in full or open_:
            target[s] = float(MAX_REPEATS * sizes[s]) if full else weight[s] / total * left
        left -= sum(target[s] for s in order if s in full)
        open_ = open_ - full if full else set()
    shares = []
    for s in order:
        blocks = -(-sizes[s] // block_words)
        slots = min(round(target[s] * blocks / sizes[s]), MAX_REPEATS * blocks) if blocks else 0
        shares.append(Share(s, sizes[s], target[s], blocks, slots))
    return shares


def draw_shards(slots: list[int], shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> np.ndarray:
    """Slots of each source (columns) in each shard (rows).

    Each shard draws its counts from a multinomial distribution over what the
    sources still have to give; no source gives more, so the sums are exact.
    """
    left, random = np.array(slots, dtype=np.int64), np.random.default_rng(seed)
    shards = max(1, -(-int(left.sum()) // shard_slots))
    drawn = np.zeros((shards, len(left)), dtype=np.int64)
    for k in range(shards):
        if left.sum():
            own = -(-int(left.sum()) // (shards - k))
            drawn[k] = left if k == shards - 1 else np.minimum(random.multinomial(own, left / left.sum()), left)
            left -= drawn[k]
    return drawn


def _mixed(half_value: np.ndarray, key: np.ndarray, turn: int) -> np.ndarray:
    mixed = (half_value + key + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(32))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` puts each index; ``key`` chooses the permutation.

    Four Feistel rounds permute the next power of four; results beyond
    ``size`` are permuted again until they fall inside. ``back`` undoes it.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        v, h, m, k = value[todo], half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = v >> h, v & m
        for turn in range(4):
            if back:
                left, right = right ^ (_mixed(left, k, 3 - turn) & m), left
            else:
                left, right = right, left ^ (_mixed(right, k, turn) & m)
        value[todo] = (left << h) | right
        todo = todo[value[todo] >= size[todo].astype(np.uint64)]
    return value.astype(np.int64)


def slots_of_blocks(source: np.ndarray, block: np.ndarray, blocks: np.ndarray, ends: np.ndarray) -> list[list[tuple[int, int]]]:
    """The shard and slot of every place that each block fills in the mix.

    ``blocks`` are those of each source, ``ends`` the slots that each source
    (columns) has filled after each shard (rows). Slot ``n`` of a source takes
    the block to which the permutation of its turn, ``n // blocks``, maps
    ``n % blocks``; so a block finds its slots by undoing each turn's permutation.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in block]
    for turn in range(MAX_REPEATS):
        slot = turn * blocks[source] + permute(block, blocks[source], source * MAX_REPEATS + turn + SEED, back=True)
        for s in np.unique(source):
            rows = np.flatnonzero((source == s) & (slot < ends[-1, s]))
            for row, shard in zip(rows, np.searchsorted(ends[:, s], slot[rows], side="right")):
                found[row].append((int(shard), int(slot[row])))
    return found


def _source_sizes(sized: DataFrame, source: str, size: str) -> dict[str | None, int]:
    return {r[0]: r[1] for r in sized.groupBy(source).agg(F.sum(size)).collect()}


def mixed_pieces(
    sized: DataFrame,
    shares: list[Share],
    order: str,
    source: str = "source",
    size: str = "size",
    text: str | None = None,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """The pieces of documents in the blocks that the mix takes.

    Has the columns of ``sized``, with ``size`` the words of the piece, and
    ``text``, if named, cut to it; ``shard`` and ``slot`` tell its place. The
    words of a source, in the order of a hash of ``order``, make blocks of
    ``block_words``, the last one shorter. Words are counted up in small
    buckets first, so that a large source is spread over many tasks. ``sizes``
    may give ``order``, ``source`` and ``size`` of the same rows as a written
    table, which saves counting the words again. Texts are shuffled once.
    """
    names = {s.source: k for k, s in enumerate(shares)}
    number = F.coalesce(*[F.when(F.col(source).eqNullSafe(F.lit(s)), k) for s, k in names.items()], F.lit(-1))
    sizes = sized if sizes is None else sizes
    buckets = max(1, sizes.count() // BUCKET_ROWS)

    def in_buckets(df: DataFrame) -> DataFrame:
        return df.withColumns({"_source": number, "_order": F.xxhash64(order)}).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))

    rows = in_buckets(sized)
    sums = in_buckets(sizes).groupBy("_source", "_bucket").agg(F.sum(size).alias("_words"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sums.select("_source", "_bucket", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_order", order, size).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.where(F.col(size) > 0).withColumn("_end", F.sum(size).over(inside)).join(firsts, ["_source", "_bucket"])
    start, end = F.col("_first") + F.col("_end") - F.col(size), F.col("_first") + F.col("_end")
    width = F.lit(block_words)
    blocks = np.array([s.blocks for s in shares], dtype=np.int64)
    ends = np.cumsum(draw_shards([s.slots for s in shares], shard_slots), axis=0)
    places = F.pandas_udf(lambda s, b: pd.Series(slots_of_blocks(s.to_numpy(), b.to_numpy(), blocks, ends)), "array<struct<shard: int, slot: bigint>>")

    def piece(block: Column, spaced: Column | None = None) -> Column:
        low, high = F.greatest(start, block * width), F.least(end, (block + 1) * width)
        own = [] if spaced is None else [F.array_join(F.slice(spaced, (low - start + 1).cast("int"), (high - low).cast("int")), "").alias("text")]
        return F.struct(block.alias("block"), (high - low).alias("size"), *own)

    found = F.sequence(F.floor(start / width), F.floor((end - 1) / width))
    if text:
        # A text is split once, however many pieces it has.
        spaced = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
        cut = let(spaced, lambda w: F.transform(found, lambda block: piece(block, w)))
    else:
        cut = F.transform(found, lambda block: piece(block))
    others = [c for c in sized.columns if c not in (size, text)]
    pieces = placed.select(*others, "_source", F.explode(cut).alias("_piece"))
    taken = pieces.withColumn("_place", F.explode(places("_source", "_piece.block")))
    own = {size: F.col("_piece.size")} | ({text: F.col("_piece.text")} if text else {})
    return taken.select(*[own[c].alias(c) if c in own else c for c in sized.columns], "_place.shard", "_place.slot")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix as rows with the columns of ``docs``: each a piece of a document, as often as the mix takes it.

    White space before a word goes with it. Texts without words give no
    piece. Each output partition is one shard, with the blocks drawn for it
    from each source in random order, so that sources alternate.
    """
    # The other columns travel as one, so that their names can't clash with those of the mix.
    rest = F.struct(*[F.col(c) for c in docs.columns if c != text], F.lit(0).alias(free_name(docs, "filler"))).alias("rest")
    sized = docs.select(
        F.col(id_column).alias("id"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("bigint").alias("size"), F.col(text).alias("text"), rest
    )
    sizes = written(sized.select("id", "source", "size"), "sizes")
    shares = share_out(_source_sizes(sizes, "source", "size"))
    mix = mixed_pieces(sized, shares, "id", "source", "size", "text", shard_slots=shard_slots, sizes=sizes)
    shards = len(draw_shards([s.slots for s in shares], shard_slots))
    own = [F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns]
    return mix.repartitionById(shards, F.col("shard")).sortWithinPartitions(F.xxhash64("slot")).select(*own)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = written(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")), "sizes")
    shares = share_out(_source_sizes(sized, "source", "size"))

    def of_source(value: str) -> Column:
        return F.coalesce(F.lit(None), *[F.when(F.col("source").eqNullSafe(F.lit(s.source)), F.lit(getattr(s, value))) for s in shares])

    taken = mixed_pieces(sized, shares, "doc_id").select("doc_id", "source", F.lit(0).cast("bigint").alias("size"), F.col("size").alias("taken"))
    rows = sized.withColumn("taken", F.lit(0).cast("bigint")).unionByName(taken)
    return rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken")).select(
        "doc_id", "size", of_source("size").cast("bigint").alias("source_size"), of_source("target").cast("double").alias("target"), "taken"
    )
