"""How far the sources of each language differ in their words.

Term counts come from single-pass in-memory indexing: a task counts the words
of its texts until its index is full and puts it out as a run in term order,
cut by a hash of the term. Each hash shard then merges its runs on a heap into
frequencies. Two sources are compared by what each of their terms changes
against a pair of sources that have no terms, so that terms which neither
source has cost nothing.
"""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.llm.common import join_unique, written

#: A term counts if so many documents of its language have it.
MIN_DOCUMENTS = 10
#: Terms a source lists at most.
TOP_TERMS = 10
#: Entries of a task's index at which it is put out as a run, which bounds the task's memory.
RUN_ENTRIES = 400_000
#: Entries of a run in one row.
CHUNK_ENTRIES = 4096
#: Entries that a merge takes in at once, beside those of rows that reach further.
MERGED_ENTRIES = 100_000
#: Cells of the count matrix compared at once.
CELLS_AT_ONCE = 1 << 20
PARTS_PER_SHARE = 1_000_000_000

#: Letters and all characters beyond ASCII make terms; A-Z are lower-cased and other bytes are gaps.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_ENTRIES = [("terms", pa.binary()), ("sources", pa.string()), ("counts", pa.int64()), ("documents", pa.int64())]
_RUN = "shard int, lang string, first binary, terms array<binary>, sources array<string>, counts array<bigint>, documents array<bigint>"


def term_list(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


def _as_run(index: dict[tuple[str, str], tuple[Counter, Counter]], shards: int) -> pa.RecordBatch:
    """The entries of an index, ordered by shard, language and term, in rows of one shard and language each."""
    columns: dict[str, list] = {name: [] for name in ("shard", "lang", "terms", "sources", "counts", "documents")}
    for (lang, source), (counts, documents) in index.items():
        columns["shard"] += [zlib.crc32(t) % shards for t in counts]
        columns["lang"] += [lang] * len(counts)
        columns["terms"] += counts
        columns["sources"] += [source] * len(counts)
        columns["counts"] += counts.values()
        columns["documents"] += map(documents.__getitem__, counts)
    types = {"shard": pa.int32(), "lang": pa.string(), **dict(_ENTRIES)}
    table = pa.table({name: pa.array(values, types[name]) for name, values in columns.items()})
    table = table.sort_by([("shard", "ascending"), ("lang", "ascending"), ("terms", "ascending")]).combine_chunks()
    shard, lang = table["shard"].to_numpy(), table["lang"].to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (lang[1:] != lang[:-1])))
    ends = np.append(starts[1:], len(shard))
    cuts = np.concatenate([np.arange(s, e, CHUNK_ENTRIES) for s, e in zip(starts, ends)])
    offsets = pa.array(np.append(cuts, len(shard)), pa.int32())
    whole = lambda name: table[name].chunk(0)
    lists = [pa.ListArray.from_arrays(offsets, whole(name)) for name, _ in _ENTRIES]
    heads = [whole(name).take(pa.array(cuts)) for name in ("shard", "lang", "terms")]
    return pa.RecordBatch.from_arrays(heads + lists, ["shard", "lang", "first", *[name for name, _ in _ENTRIES]])


def term_runs(docs: DataFrame, shards: int) -> DataFrame:
    """Sorted runs of term counts by ``lang`` and ``source``, from rows of ``lang``, ``source`` and ``text`` (UTF-8 bytes)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        entries = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = term_list(text)
                if not found:
                    continue
                counts, documents = index[lang, source]
                entries -= len(counts)
                counts.update(found)
                documents.update(set(found))
                entries += len(counts)
                if entries >= RUN_ENTRIES:
                    yield _as_run(index, shards)
                    index.clear()
                    entries = 0
        if index:
            yield _as_run(index, shards)

    return docs.select("lang", "source", "text").mapInArrow(each, _RUN)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple]]]:
    """The language and the entries of each row of runs."""
    for batch in batches:
        for k, lang in enumerate(batch.column("lang").to_pylist()):
            yield lang, list(zip(*(batch.column(name)[k].values.to_numpy(zero_copy_only=False).tolist() for name, _ in _ENTRIES)))


def _merged(rows: Iterator[tuple[str, list[tuple]]]) -> Iterator[tuple[str, Iterator[tuple[bytes, str, int, int]]]]:
    """All entries of runs in order of language and term, a stretch at a time.

    ``rows`` are in order of language and first term. A heap merges the rows at
    hand up to the first term of the next row, as no later row has an entry
    before it; the rest waits, so that few rows are held at once.
    """
    held: list[list[tuple]] = []
    lang, size, enough = None, 0, MERGED_ENTRIES
    for own, row in rows:
        if own != lang or size >= enough:
            end = row[0][:1] if own == lang else None
            cuts = [bisect_left(entries, end) if end else len(entries) for entries in held]
            yield lang, heapq.merge(*(entries[:cut] for entries, cut in zip(held, cuts)))
            held = [entries[cut:] for entries, cut in zip(held, cuts) if cut < len(entries)]
            lang, size = own, sum(map(len, held))
            enough = max(MERGED_ENTRIES, 2 * size)
        held.append(row)
        size += len(row)
    yield lang, heapq.merge(*held)


def term_frequencies(runs: DataFrame, shards: int, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each term that ``min_documents`` documents of a language have, with its count in every source that has it."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "term", "sources", "counts"]
        types = [pa.string(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64())]
        kept: list[tuple] = []

        def put_out() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), types)], names)
            kept.clear()
            return out

        for lang, entries in _merged(_rows(batches)):
            for term, own in groupby(entries, itemgetter(0)):
                own = list(own)
                if len(own) < min_documents and sum(e[3] for e in own) < min_documents:
                    continue
                by_source: Counter = Counter()
                for _, source, count, _ in own:
                    by_source[source] += count
                kept.append((lang, term, list(by_source), list(by_source.values())))
                if len(kept) >= CHUNK_ENTRIES:
                    yield put_out()
        if kept:
            yield put_out()

    merged = runs.repartitionById(shards, F.col("shard")).sortWithinPartitions("lang", "first")
    return merged.mapInArrow(each, "lang string, term binary, sources array<string>, counts array<bigint>")


def shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, without overflow for up to 9e15 words."""
    whole, rest = total + 2 * terms, count + 2
    out = np.zeros(np.broadcast(whole, rest).shape, dtype=np.int64)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of terms, what they change in every pair of sources, and each source's foremost terms."""
    columns = ["lang", "source", "other", "term", "value"]
    types = [pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64()]
    for batch in batches:
        for lang in batch.column("lang").unique().to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            scale, n_terms = rows.column("groups")[0].as_py(), rows.column("n_terms")[0].as_py()
            names = [g["source"] for g in scale]
            totals = np.array([g["total"] for g in scale], dtype=np.int64)
            none = shares(np.zeros(len(names), dtype=np.int64), totals, n_terms)
            step = max(1, CELLS_AT_ONCE // len(names))
            for start in range(0, len(rows), step):
                part, out = rows.slice(start, step), []
                terms, sources = part.column("term"), part.column("sources")
                counts = np.zeros((len(part), len(names)), dtype=np.int64)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(sources).to_numpy())
                column = pc.index_in(sources.flatten(), value_set=pa.array(names, pa.string())).to_numpy()
                counts[row, column] = part.column("counts").flatten().to_numpy()
                p = shares(counts, totals, n_terms)
                q = shares(counts.sum(axis=1), totals.sum(), n_terms)
                for k, source in enumerate(names):
                    has = np.flatnonzero(counts[:, k])
                    change = _gap(p[has, k, None], p[has]) - _gap(none[k], none)
                    # Where both have the term, the first of the two has counted it.
                    change[:, :k][counts[has, :k] > 0] = 0
                    sums = change.sum(axis=0)
                    out += [(lang, source, names[j], None, int(sums[j])) for j in np.flatnonzero(sums) if j != k]
                    more = has[p[has, k] > q[has]]
                    value = _gap(p[more, k], q[more])
                    if len(value) > TOP_TERMS:
                        least = np.partition(value, -TOP_TERMS)[-TOP_TERMS]
                        more, value = more[value >= least], value[value >= least]
                    best = sorted(zip((-value).tolist(), (terms[r].as_py() for r in more)))[:TOP_TERMS]
                    out += [(lang, source, None, term, -v) for v, term in best]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], columns)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each source of a language, how far every other source is from it, and the terms that mark it out.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as an empty
    string in each, so rows without a source are a source of their own. Equal
    rows count each time. Other columns are ignored, and an empty table gives
    no rows. Columns: ``lang``, ``source``, ``part`` (``pair`` or ``term``),
    ``item`` (the other source, or the term), ``value`` and ``rank``; equal
    values are ranked by item. The list of a language's sources is held as one
    row, as the report has a row for each pair of them.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = docs.select(empty("lang"), empty("source"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    found = written(term_frequencies(term_runs(rows, shards), shards, min_documents), "frequencies")

    each = found.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e")).select("lang", F.col("e.sources").alias("source"), F.col("e.counts").alias("total"))
    silent = rows.select("lang", "source").distinct().withColumn("total", F.lit(0).cast("bigint"))
    totals = each.unionByName(silent).groupBy("lang", "source").agg(F.sum("total").alias("total"))
    terms = found.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = written(totals.join(terms, "lang", "left").withColumn("n_terms", F.coalesce("n_terms", F.lit(0))), "sources")

    scales = groups.where("n_terms > 0").groupBy("lang", "n_terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    changes = written(
        join_unique(found, scales, "lang").mapInArrow(_compare, "lang string, source string, other string, term binary, value bigint"), "changes"
    )

    bare = lambda total: F.lit(1) + F.call_function("div", F.lit(2 * PARTS_PER_SHARE).cast("bigint"), F.col(total) + 2 * F.col("n_terms"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    pairs = groups.join(other, "lang").where(F.col("source") != F.col("item"))
    pairs = pairs.withColumns({"p": F.when(F.col("n_terms") > 0, bare("total")), "q": F.when(F.col("n_terms") > 0, bare("other_total"))})
    start = F.coalesce(F.col("n_terms") * F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q")), F.lit(0))
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    changed = changes.where("other is not null").select("lang", both.alias("e"), "value").select("lang", "e.*", "value")
    pair = pairs.select("lang", "source", "item", start.alias("value")).unionByName(changed).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    term = changes.where("term is not null").select("lang", "source", F.col("term").cast("string").alias("item"), "value")

    return _ranked(pair, "pair").unionByName(_ranked(term, "term").where(F.col("rank") <= TOP_TERMS))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` with their place among those of their source."""
    order: list[Column] = [F.col("value").desc(), F.col("item").asc()]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of the ``documents`` table differ, and by which terms."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
