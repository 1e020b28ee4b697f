"""Incremental-load building blocks: poll collapsing, upserts and anti-joins.

All of them are aggregates with map-side partial aggregation or equi-joins,
so a hot key (one city polled by many collectors, a run landed many times)
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def collapse_polls(
    df: DataFrame,
    keys: str | Sequence[str],
    keep: str = "last",
    order: str = "poll_seq",
) -> DataFrame:
    """One row per key: the row of the last (or first) poll in ``order``.

    This makes a batch of many polls equal to loading them one at a time:
    dimensions keep the last poll, observations the first. Ties in
    ``order`` are broken by the remaining columns, so the result is
    deterministic. ``max``/``min`` over a struct combine map-side.
    """
    if keep not in ("last", "first"):
        raise ValueError(f"keep must be 'last' or 'first', not {keep!r}")
    ks = _keys(keys)
    rest = [c for c in df.columns if c not in ks and c != order]
    packed = F.struct(F.col(order), *[F.col(c) for c in rest])
    pick = F.max(packed) if keep == "last" else F.min(packed)
    return (
        df.groupBy(*ks)
        .agg(pick.alias("_row"))
        .select(*ks, *[F.col("_row")[c].alias(c) for c in [order, *rest]])
        .select(*df.columns)
    )


def dedupe_landed(df: DataFrame, key: str = "poll_seq", order: str = "landed_at") -> DataFrame:
    """Keeps the earliest landed copy of each redelivered payload line."""
    return collapse_polls(df, key, keep="first", order=order) if order in df.columns else (
        df.dropDuplicates([key])
    )


def new_rows(
    source: DataFrame,
    target: DataFrame,
    keys: str | Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Rows of ``source`` whose key is not in ``target`` (a left anti-join).

    ``target`` is reduced to its key columns first, so only keys are
    shuffled. With ``null_safe`` a null key matches a null key.
    """
    ks = _keys(keys)
    right = target.select(*[F.col(k).alias(f"_t_{k}") for k in ks])
    if null_safe:
        cond = [source[k].eqNullSafe(right[f"_t_{k}"]) for k in ks]
    else:
        cond = [source[k] == right[f"_t_{k}"] for k in ks]
    return source.join(right, cond, "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """A merge: matched rows take all of ``source``'s values, the rest are
    inserted, and target rows missing from ``source`` stay. Never deletes.

    One full outer join, so each side is read and shuffled once. ``source``
    must be unique on ``keys`` (collapse it first); the result has
    ``target``'s columns. A null key never matches, as in SQL.
    """
    ks = _keys(keys)
    cols = target.columns
    t = target.select(*[F.col(c).alias("_t_" + c) for c in cols])
    s = source.select(*[F.col(c).alias("_s_" + c) for c in cols], F.lit(True).alias("_s_present"))
    joined = t.join(s, [t["_t_" + k] == s["_s_" + k] for k in ks], "full_outer")
    hit = F.col("_s_present").isNotNull()
    return joined.select(
        *[F.when(hit, F.col("_s_" + c)).otherwise(F.col("_t_" + c)).alias(c) for c in cols]
    )


def matched_rows(source: DataFrame, target: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows of ``source`` whose key is in ``target`` (a left semi-join):
    the updates of an upsert."""
    ks = _keys(keys)
    right = target.select(*[F.col(k).alias(f"_t_{k}") for k in ks])
    return source.join(right, [source[k] == right[f"_t_{k}"] for k in ks], "left_semi")


def with_run_key(df: DataFrame, run: str = "run_id") -> DataFrame:
    """Adds ``solo_seq``: a line without a run is a run of its own.

    Runs are keyed by ``(run, solo_seq)``; ``solo_seq`` is the line's
    ``poll_seq`` when its run is unknown and null otherwise.
    """
    if run not in df.columns:
        df = df.withColumn(run, F.lit(None).cast("long"))
    if "solo_seq" in df.columns:
        return df
    return df.withColumn("solo_seq", F.when(F.col(run).isNull(), F.col("poll_seq")))


def problem_runs(staged: DataFrame, run: str = "run_id") -> DataFrame:
    """Runs a one-poll-at-a-time load would reject, with the reason.

    A run fails when any of its payloads is invalid, when it fetched one
    city twice, or when one condition id came with two texts: each of these
    aborts that poll's load. Every payload yields one item for its city and
    one for its condition, so a single aggregate (combined map-side) finds
    all three. Columns: ``run``, ``solo_seq`` and ``problem``, one row per
    run and problem.
    """
    keyed = with_run_key(staged, run)
    bad = F.col("reason").isNotNull()
    seq = F.when(~bad, F.col("poll_seq"))
    text = F.when(~bad, F.struct("condition_description", "condition_main"))
    none_text = F.lit(None).cast("struct<condition_description:string,condition_main:string>")
    items = F.array(
        F.struct(F.lit("city").alias("kind"), F.col("city_id").alias("key"), seq.alias("seq"),
                 none_text.alias("text"), bad.alias("bad")),
        F.struct(F.lit("condition").alias("kind"), F.col("condition_id").alias("key"),
                 F.lit(None).cast("long").alias("seq"), text.alias("text"), bad.alias("bad")),
    )
    per_key = (
        keyed.select(run, "solo_seq", F.explode(items).alias("i"))
        .select(run, "solo_seq", "i.*")
        .groupBy(run, "solo_seq", "kind", "key")
        .agg(
            F.max("bad").alias("bad"),
            (F.min("seq") != F.max("seq")).alias("seqs"),
            (F.min("text") != F.max("text")).alias("texts"),
        )
    )
    problem = (
        F.when(F.col("bad"), F.lit("invalid_payload"))
        .when((F.col("kind") == "city") & F.col("seqs"), F.lit("repeated_city"))
        .when((F.col("kind") == "condition") & F.col("texts"), F.lit("conflicting_condition"))
    )
    return (
        per_key.select(run, "solo_seq", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .distinct()
    )


def accept_runs(
    staged: DataFrame,
    on_invalid: str = "reject_run",
    run: str = "run_id",
    problems: DataFrame | None = None,
) -> DataFrame:
    """The valid payloads that a sequence of one-run loads would accept.

    ``staged`` carries ``reason`` (see ``with_reason``) and a run key; a
    line without a run is its own run. Modes:

    - ``"fail"``: raise if any run has a problem (one poll per batch);
    - ``"reject_run"``: drop every run with a problem, keep the rest;
    - ``"quarantine"``: drop only invalid payloads; repeated cities and
      conditions are then resolved by ``collapse_polls``.

    ``problems`` may pass ``problem_runs(staged)`` already computed.
    """
    good = staged.where(F.col("reason").isNull()).drop("reason")
    if on_invalid == "quarantine":
        return good
    if problems is None:
        problems = problem_runs(staged, run)
    if on_invalid == "fail":
        if problems.limit(1).count():
            raise ValueError(f"rejected runs, for example {problems.limit(5).collect()}")
        return good
    if on_invalid != "reject_run":
        raise ValueError(f"unknown on_invalid mode {on_invalid!r}")
    keyed = with_run_key(good, run)
    kept = new_rows(keyed, problems.select(run, "solo_seq"), [run, "solo_seq"], null_safe=True)
    return kept.drop("solo_seq")
