"""Find benchmark items in documents: SimHash of item-sized windows, looked up by
blocks of bits, then the exact similarity of their word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import free_name, let, written

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Fingerprints that differ in at most ``RADIUS`` of 64 bits agree on at least one of ``RADIUS + 1`` blocks.
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
#: Rows made from a benchmark that may be broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return let(spaced, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " ")))


def _shingle(found: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(found, at + k) for k in range(SHINGLE_WORDS)])


def _shingles(found: Column) -> Column:
    """Hashes of all shingles of an array with at least ``SHINGLE_WORDS`` words."""
    return F.transform(F.sequence(F.lit(0), F.size(found) - SHINGLE_WORDS), lambda k: _shingle(found, k))


def simhash(found: Column) -> Column:
    """A 64-bit fingerprint of words: a bit is set if more than half of the words' hashes have it."""

    def bits(hashes: Column) -> Column:
        ones = lambda bit: F.size(F.filter(hashes, lambda h: F.expr("1L") == F.call_function("getbit", h, bit).cast("bigint")))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)),
            F.lit(0).cast("bigint"),
            lambda made, bit: made.bitwiseOR(F.when(2 * ones(bit) > F.size(hashes), F.call_function("shiftleft", F.expr("1L"), bit)).otherwise(F.expr("0L"))),
        )

    return let(F.transform(found, lambda w: F.xxhash64(w)), bits)


def _block(code: Column, number: Column | int) -> Column:
    shift = F.lit(number) * BLOCK_BITS if isinstance(number, int) else number * BLOCK_BITS
    return F.call_function("shiftrightunsigned", code, shift.cast("int")).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("bigint"))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles, each shingle weighing as often as it occurs."""
    times = lambda x, xs: F.size(F.filter(xs, lambda y: y == x))
    once = (F.size(F.array_distinct(a)) == F.size(a)) | (F.size(F.array_distinct(b)) == F.size(b))
    counted = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(x, a), times(x, b)))
    shared = F.when(once, F.size(F.array_intersect(a, b))).otherwise(counted)
    return let(shared, lambda s: s / (F.size(a) + F.size(b) - s))


def _small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if a count shows that it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``id_column``, ``item_id``, ``similarity`` and ``position`` of every item that a document holds.

    An item is found where a window of as many words has five-word shingles
    with a similarity of ``LEAST_SIMILARITY`` or more; the best window
    counts, the first one of equals. Windows stand where a shingle that the
    document shares with an item puts the item's beginning, as others have
    no similarity. Case and punctuation don't matter. Items of fewer than five
    words are too short to tell and aren't looked for, nor are null texts.
    """
    known = items.select(F.col(item_id).alias("item_id"), plain_words(F.col(item_text)).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    known = written(known.select("item_id", F.size("words").alias("length"), simhash(F.col("words")).alias("code"), _shingles(F.col("words")).alias("shingles")), "items")
    starts = known.select("length", "shingles", F.posexplode("shingles").alias("place", "shingle"))
    before = F.get("shingles", F.col("place") - 1)
    starts = _small(starts.select("shingle", "place", "length", before.alias("before")).distinct())

    texts = docs.select(F.col(id_column).alias("id"), plain_words(F.col(text)).alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    placed = texts.select("id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at"))
    hits = placed.withColumn("shingle", _shingle(F.col("words"), F.col("at"))).join(starts, "shingle")
    # Only the first shingle of a shared run sets a window; the others would set the same one.
    runs = hits.where((F.col("at") == 0) | F.col("before").isNull() | (_shingle(F.col("words"), F.col("at") - 1) != F.col("before")))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.size("words") - F.col("length")))
    windows = runs.select("id", "length", start.alias("position"), F.slice("words", start + 1, F.col("length")).alias("window")).distinct()
    coded = windows.select("id", "length", "position", _shingles(F.col("window")).alias("own"), simhash(F.col("window")).alias("own_code"))
    coded = written(coded, "windows")

    numbers = F.sequence(F.lit(0), F.lit(RADIUS))
    index = known.select("*", F.explode(numbers).alias("number")).withColumn("bits", _block(F.col("code"), F.col("number")))
    probes = coded.select("*", F.explode(numbers).alias("number")).withColumn("bits", _block(F.col("own_code"), F.col("number")))
    near = probes.join(_small(index), ["length", "number", "bits"])
    first = F.coalesce(*[F.when(_block(F.col("code"), k) == _block(F.col("own_code"), k), k) for k in range(RADIUS + 1)])
    near = near.where((F.bit_count(F.col("code").bitwiseXOR(F.col("own_code"))) <= RADIUS) & (first == F.col("number")))
    scored = near.select("id", "item_id", "position", similarity(F.col("own"), F.col("shingles")).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("position")).alias("back"))).alias("best")
    found = scored.where(F.col("similarity") >= LEAST_SIMILARITY).groupBy("id", "item_id").agg(best)
    return found.select(F.col("id").alias(id_column), "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.back")).alias("position"))


def without_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose document holds no item; columns as they were.

    Rows that share an id, or have none, are judged as one document.
    """
    key = free_name(docs, "found_id")
    found = written(find_items(docs, items, id_column, text).select(F.col(id_column).alias(key)).distinct(), "found")
    return docs.join(found, docs[id_column].eqNullSafe(found[key]), "left_anti")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_items(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
