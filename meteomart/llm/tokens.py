"""Token ids of whole documents in fixed-width packed blocks.

A block is one row of a Parquet table: the ids of some whole documents, each
id in as few bits as the vocabulary needs, with the offset of every document.
The id at place ``i`` stands at bit ``i * bits``, so any range is read without
the rest, and numpy unpacks a range at once.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteomart.session import scratch_root

END_ID = 0
#: A block ends with the first document that brings it to so many ids.
BLOCK_IDS = 1 << 18
#: Words whose ids a worker remembers, which bounds its memory.
REMEMBERED_WORDS = 400_000
WORDS_AT_ONCE = 512


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first. Eight ids fill whole bytes, and are shifted in place together."""
    groups = np.zeros((-(-len(ids) // 8), 8), dtype=np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(groups), bits), dtype=np.uint8)
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = groups[:, k] << np.uint64(shift)
        for j in range((bits + shift + 7) // 8):
            out[:, first + j] |= (value >> np.uint64(8 * j)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * bits // 8)]


def unpack(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from place ``start`` on, for ids of up to 32 bits."""
    before, groups = start // 8, -(-(start + count) // 8) - start // 8
    raw = payload[before * bits : (before + groups) * bits]
    raw = np.frombuffer(raw + bytes(groups * bits - len(raw)), dtype=np.uint8).reshape(groups, bits)
    out = np.empty((groups, 8), dtype="<u4")
    for k in range(8):
        first, shift = divmod(k * bits, 8)
        value = np.zeros(groups, dtype=np.uint64)
        for j in range((bits + shift + 7) // 8):
            value |= raw[:, first + j].astype(np.uint64) << np.uint64(8 * j)
        out[:, k] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - before * 8 :][:count]


class Encoder:
    """Ids of texts, as the tokenizer gives them for the whole text.

    A byte-level vocabulary cuts a text before every space that a visible
    character follows, and never joins across a cut. So each distinct word
    is encoded once, and a text is put together from its words. Texts with
    other spaces, and other kinds of vocabulary, are encoded as they are.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        kind = json.loads(spec)
        before = kind["pre_tokenizer"] or {}
        self.by_word = (
            kind["model"]["type"] == "BPE"
            and kind["normalizer"] is None
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before["add_prefix_space"]
            and not any(set(t["content"]) & {" "} or t["lstrip"] or t["rstrip"] for t in kind["added_tokens"])
        )
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        added = {t["id"]: len(t["content"].encode()) for t in kind["added_tokens"]}
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = added.get(i, len(token))
        self.words: dict[str, bytes] = {}
        self.odd_spaces = re.compile(r" (?:\s|\Z)").search

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words that follow a space, many in one text, and cut the ids where the words' bytes end."""
        groups = [words[k : k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._whole([" " + " ".join(g) for g in groups])):
            ends = np.cumsum([len(w.encode()) + 1 for w in group])
            reached = np.cumsum(self.sizes[np.frombuffer(ids, dtype="<u4")])
            cuts = [0, *((np.searchsorted(reached, ends) + 1) * 4).tolist()]
            self.words.update(zip(group, (ids[a:b] for a, b in zip(cuts, cuts[1:]))))

    def _forget(self) -> None:
        """Keep the shorter words, up to half of them, as they come up most."""
        most = sorted(map(len, self.words))[REMEMBERED_WORDS // 2]
        self.words = {w: ids for w, ids in self.words.items() if len(w) < most}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        whole = [k for k, t in enumerate(texts) if not self.by_word or self.odd_spaces(t)]
        for k, ids in zip(whole, self._whole([texts[k] for k in whole])):
            out[k] = ids
        skip = set(whole)
        parts = {k: t.split(" ") for k, t in enumerate(texts) if t and k not in skip}
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        known = self.words
        self._learn(list({w for p in parts.values() for w in p[1:] if w not in known}))
        for (k, p), first in zip(parts.items(), self._whole([p[0] for p in parts.values()])):
            out[k] = first + b"".join(map(known.__getitem__, p[1:]))
        return out


@lru_cache(maxsize=2)
def _encoder(spec: str) -> Encoder:
    return Encoder(spec)


BLOCK_SCHEMA = (
    "shard int, block int, start bigint, n_ids bigint, bits int, doc_ids array<bigint>, doc_starts array<bigint>, payload binary"
)


def token_blocks(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", end_id: int = END_ID) -> DataFrame:
    """Blocks of the ids of all rows, each text followed by ``end_id``.

    A partition becomes a shard, in the order of its rows; ``start`` counts
    the ids before a block in its shard. A null text counts as empty. Rows
    without an id and repeated rows are kept as they are. ``tokenizer`` is
    the path of a tokenizer file on the driver.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(spec), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        schema = pa.schema(
            [("shard", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32())]
            + [("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("payload", pa.binary())]
        )
        block = start = size = 0
        ids, names, starts = [], [], []

        def row() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), dtype="<u4"), encoder.bits)
            values = [shard, block, start, size, encoder.bits, names, starts, packed]
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for name, own in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    names.append(name)
                    starts.append(size)
                    ids += [own, end]
                    size += len(own) // 4 + 1
                    if size >= BLOCK_IDS:
                        yield row()
                        block, start, size = block + 1, start + size, 0
                        ids, names, starts = [], [], []
        if names:
            yield row()

    return docs.select(F.col(id_column).cast("bigint"), text).mapInArrow(each, BLOCK_SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text: str = "text") -> None:
    """Write the blocks of all documents in ascending order of their ids, those without an id first."""
    token_blocks(docs.repartitionByRange(id_column).sortWithinPartitions(id_column), tokenizer, id_column, text).write.parquet(path)


def place_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with ``start`` counted over all shards. One row a shard is added up and broadcast."""
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("start", F.col("start") + F.col("shard_start")).drop("shard_start")


def read_documents(blocks: DataFrame) -> DataFrame:
    """Each document of placed blocks: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the checksum of
    its ids as little-endian unsigned 32-bit integers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                starts = b["doc_starts"]
                sizes = np.diff([*starts, b["n_ids"]]).tolist()
                ids = unpack(b["payload"], b["bits"], 0, b["n_ids"])
                sums = [zlib.crc32(ids[s : s + n]) for s, n in zip(starts, sizes)]
                columns = [b["doc_ids"], [b["start"] + s for s in starts], sizes, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = ("start", "n_ids", "bits", "doc_ids", "doc_starts", "payload")
    return blocks.select(*columns).mapInArrow(each, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the ids of every document, and return place, number and checksum of the ids read back."""
    path = scratch_root(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables}/documents.parquet"), path, default_tokenizer())
    return read_documents(place_blocks(spark.read.schema(BLOCK_SCHEMA).parquet(path)))
