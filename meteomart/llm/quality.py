"""Quality rules as weak supervision: rules vote or abstain, and expectation
maximisation over all documents learns how far each rule can be trusted."""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.llm.common import free_name, let, words, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Up to so many repeated windows are looked up one by one, which is quicker than ordering all windows.
FEW_REPEATS = 40


def _repeated_words(found: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more."""
    windows = F.when(
        F.size(found) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(found) - 3),
            lambda i: F.xxhash64(F.get(found, i), F.get(found, i + 1), F.get(found, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def by_lookup(hashes: Column, repeated: Column) -> Column:
        return F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i)), lambda i: i.isNotNull())

    def by_order(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda x, other: (x["h"] == other["h"]).eqNullSafe(True)
        return let(
            in_order,
            lambda s: F.sort_array(
                F.transform(F.filter(s, lambda x, k: same(x, F.get(s, k + 1)) | same(x, F.get(s, k - 1))), lambda x: x["i"])
            ),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.coalesce(F.least(F.lit(3), F.get(starts, k + 1) - p), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(hashes: Column) -> Column:
        repeated = let(F.sort_array(hashes), lambda s: F.filter(s, lambda h, k: (h == F.get(s, k + 1)).eqNullSafe(True)))
        return let(
            repeated,
            lambda r: F.when(F.size(r) == 0, F.lit(0))
            .when(F.size(r) <= FEW_REPEATS, let(by_lookup(hashes, r), covered))
            .otherwise(let(by_order(hashes), covered)),
        )

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(count(h)))


def text_measures(text: Column) -> Column:
    """A struct of counts of one whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_upper`` (capital letters), ``n_sentences`` (full
    stops and question marks that end a word), ``n_lines`` with a word,
    ``n_dup_lines`` equal to an earlier one, and ``n_repeat_words`` in
    three-word windows that occur twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long").alias("n_upper"),
            F.size(F.filter(w, lambda x: F.substring(x, -1, 1).isin(".", "?"))).cast("long").alias("n_sentences"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


@dataclass(frozen=True)
class Rule:
    """Votes for one side, good or bad, where its condition holds, and abstains elsewhere."""

    name: str
    good: bool
    votes: Column


def default_rules(m: Column) -> list[Rule]:
    """Rules over the measures ``m`` of texts with at least one word."""

    def share(count: str, whole: str) -> Column:
        return m[count] / F.greatest(m[whole], F.lit(1))

    return [
        Rule("symbols", False, share("n_symbols", "n_words") > 0.1),
        Rule("capitals", False, share("n_upper", "word_chars") > 0.3),
        Rule("repeated_words", False, share("n_repeat_words", "n_words") > 0.4),
        Rule("repeated_lines", False, share("n_dup_lines", "n_lines") > 0.3),
        Rule("word_length", False, ~share("word_chars", "n_words").between(2.5, 12)),
        Rule("sentences", True, share("n_sentences", "n_words").between(0.02, 0.3)),
    ]


@dataclass(frozen=True)
class RuleModel:
    """The share of bad texts, and how often each rule votes on texts of its own and of the other side."""

    bad_share: float
    rates: list[tuple[float, float]]

    def evidence(self, rules: list[Rule]) -> list[tuple[float, float]]:
        """What a vote and what an abstention of each rule add to the log odds of good against bad."""
        sign = [1 if r.good else -1 for r in rules]
        return [(s * log(own / other), s * log((1 - own) / (1 - other))) for s, (own, other) in zip(sign, self.rates)]

    def prior(self) -> float:
        return log((1 - self.bad_share) / self.bad_share)


#: A rule's rates start here. Rules against a text may wrongly vote on few good ones, so that "bad" keeps its meaning.
FIRST_RATES = {False: (0.3, 0.005), True: (0.9, 0.5)}
MOST_FALSE = {False: 0.02, True: 0.999}


def fit_rules(counts: dict[tuple[bool, ...], int], rules: list[Rule], rounds: int = 50) -> RuleModel:
    """Expectation maximisation over how often each pattern of votes occurs.

    ``counts`` has at most ``2 ** len(rules)`` entries, whatever the corpus.
    Without any, the model keeps its first rates.
    """
    model = RuleModel(0.1, [FIRST_RATES[r.good] for r in rules])
    for _ in range(rounds):
        bad, total = 1.0, 10.0
        voted = [[0.5, 0.5] for _ in rules]  # expected votes on good, on bad texts
        evidence = model.evidence(rules)
        for pattern, n in counts.items():
            odds = model.prior() + sum(e[0] if vote else e[1] for e, vote in zip(evidence, pattern))
            p_bad = 1 / (1 + exp(max(-700.0, min(700.0, odds))))
            bad, total = bad + n * p_bad, total + n
            for v, vote in zip(voted, pattern):
                v[0] += n * (1 - p_bad) * vote
                v[1] += n * p_bad * vote
        rates = []
        for rule, (on_good, on_bad) in zip(rules, voted):
            good_rate, bad_rate = on_good / (total - bad + 1), on_bad / (bad + 1)
            own, other = (good_rate, bad_rate) if rule.good else (bad_rate, good_rate)
            rates.append((min(max(own, 0.01), 0.999), min(max(other, 1e-6), MOST_FALSE[rule.good])))
        model = RuleModel(bad / total, rates)
    return model


def judge_quality(measured: DataFrame, measures: str = "measures", quality: str = "quality") -> DataFrame:
    """``measured`` with the probability that each text is good.

    ``measures`` holds the ``text_measures`` of each row. ``quality`` is the
    posterior of the vote model, and 0 where the base limits fail, as they do
    for null and empty texts. All rows and columns stay; repeated rows count
    as often as they occur. The model is learned from the votes on every text
    that passes the base limits. ``measured`` is read twice and should be a
    written table.
    """
    m = F.col(measures)
    rules = default_rules(m)
    votes = F.array(*[F.coalesce(r.votes, F.lit(False)) for r in rules])
    patterns = measured.where(~base_failed(m)).groupBy(votes.alias("votes")).count().collect()
    model = fit_rules({tuple(r["votes"]): r["count"] for r in patterns}, rules)
    odds = F.lit(model.prior())
    for rule, (vote, abstain) in zip(rules, model.evidence(rules)):
        odds = odds + F.when(rule.votes, vote).otherwise(abstain)
    return measured.withColumn(quality, F.when(base_failed(m), 0.0).otherwise(1 / (1 + F.exp(-odds))))


def keep_good(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is good with a probability of ``least`` or more; columns as they were."""
    measures, quality = free_name(docs, "measures"), free_name(docs, "quality")
    measured = written(docs.withColumn(measures, text_measures(F.col(text))), "quality")
    return judge_quality(measured, measures, quality).where(F.col(quality) >= least).drop(measures, quality)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    measured = written(docs.select("doc_id", text_measures(F.col("text")).alias("measures")), "quality")
    m = F.col("measures")
    return judge_quality(measured).select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(m).alias("base_failed"),
        (F.col("quality") >= 0.5).alias("kept"),
        "quality",
    )
