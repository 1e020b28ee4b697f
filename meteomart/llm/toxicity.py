"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Unlabelled texts hold some toxic ones, so they can't stand for clean texts.
Non-negative positive-unlabelled learning corrects for them: with a share
``prior`` of toxic texts, the risk on clean texts is the risk of calling
unlabelled texts clean, less ``prior`` times that on toxic texts, and never
below zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 20
#: Texts of either kind that the classifier is fitted on, at most.
SAMPLE = 8000
#: Words kept as features: those most typical of toxic texts and those most typical of others.
FEATURES = 500
#: How many standard errors a word's shares in the two samples must lie apart.
LEAST_GAP = 5.0
FOLDS = 5
#: ASCII signs and digits part words.
_PARTS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def features(text: str | None) -> np.ndarray:
    """Hash buckets of the distinct lower-case words of a text, in order."""
    found = set((text or "").lower().encode().translate(_PARTS).split())
    return np.unique(np.fromiter(map(zlib.crc32, found), dtype=np.int64, count=len(found)) % BUCKETS)


@dataclass(frozen=True)
class ToxicWords:
    """A linear classifier: the weight of each bucket, and of every text."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely a text is toxic; a text without known words gets the score of the bias."""
        own = features(text)
        at = np.searchsorted(self.buckets, own).clip(max=max(len(self.buckets) - 1, 0))
        known = self.buckets[at] == own if len(self.buckets) else np.zeros(len(own), bool)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at[known]].sum(), -50, 50))))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05) -> ToxicWords:
    """Fit by the non-negative risk estimator with logistic loss, in full batches.

    Without toxic or unlabelled texts every score is ``prior``.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicWords(np.empty(0, np.int64), np.empty(0), start)
    seen = [np.bincount(np.concatenate(x), minlength=BUCKETS) for x in (toxic, unlabelled)]
    shares = [(s + 0.5) / (len(x) + 1) for s, x in zip(seen, (toxic, unlabelled))]
    # Signed root of the likelihood ratio statistic of a word's two shares, for words in several texts.
    pooled = (seen[0] + seen[1] + 1) / (len(toxic) + len(unlabelled) + 2)
    gap = (shares[0] - shares[1]) / np.sqrt(pooled * (1 - pooled).clip(1e-9) * (1 / len(toxic) + 1 / len(unlabelled)))
    gap[seen[0] + seen[1] < 5] = 0
    chosen = np.sort(np.argsort(-np.abs(gap), kind="stable")[:FEATURES])
    chosen = chosen[np.abs(gap[chosen]) > LEAST_GAP]

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen)), dtype=np.float32)
        for row, own in zip(out, texts):
            row[np.isin(chosen, own, assume_unique=True)] = 1
        return out

    p, u = matrix(toxic), matrix(unlabelled)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    w, b = np.zeros(len(chosen), dtype=np.float32), start
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        zp, zu = p @ w + b, u @ w + b
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        on_clean = np.append(u.T @ sigmoid(zu) / len(u) - prior * (p.T @ sigmoid(zp)) / len(p), sigmoid(zu).mean() - prior * sigmoid(zp).mean())
        on_toxic = prior * np.append(p.T @ (sigmoid(zp) - 1) / len(p), (sigmoid(zp) - 1).mean())
        slope = on_toxic + on_clean if clean_risk >= 0 else -on_clean
        slope[:-1] += 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = (w - change[:-1]).astype(np.float32), b - change[-1]
    return ToxicWords(chosen, w, float(b))


def held_out(id_column: Column) -> Column:
    """One row in five, by its id; rows without an id are never held out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """One of all texts that share their lowest buckets, so that copies of one text don't weigh as many."""
    return list({tuple(x[:6]): x for x in texts}.values())


def _sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` distinct ids, the same at each run."""
    return ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicWords:
    """Fit on up to ``sample`` texts labelled toxic and as many texts of any kind, none of them held out.

    The share of toxic texts is taken from all labels outside the held-out part.
    """
    labels = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic = _sample(labels.where("toxic = 1").select("doc_id"), sample).withColumn("toxic", F.lit(True))
    others = _sample(docs.where(~held_out(F.col("doc_id"))).select("doc_id"), sample).withColumn("toxic", F.lit(False))
    chosen = toxic.unionByName(others)  # at most two rows for each id, and so a small table to broadcast

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = pa.array([features(t.as_py()).tolist() for t in b.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column(0), own], ["toxic", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    table = texts.mapInArrow(each, "toxic boolean, features array<bigint>").toArrow()
    is_toxic = table["toxic"].to_numpy()
    own = [np.asarray(x.as_py(), dtype=np.int64) for x in table["features"]]
    parts = ([x for x, t in zip(own, is_toxic) if t == side] for side in (True, False))
    return fit(*map(_without_copies, parts), prior or 0.0)


def score_toxicity(docs: DataFrame, model: ToxicWords, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column`` and ``score`` of every row; a null text counts as empty."""
    kind = docs.schema[id_column].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([model.score(t.as_py()) for t in b.column(1)], pa.float64())], ["id", "score"])

    return docs.select(id_column, text).mapInArrow(each, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the labels, then score every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scores = score_toxicity(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
