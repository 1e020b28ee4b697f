"""Replay of the logged publish runs against the times lines landed.

A scheduled run sees only what had been ingested before it, with each
city's offset as its dimension showed at that moment. For every succeeded
run this finds the facts it adds: history rows visible before the run, of
the cities its wave serves, dated the run's local day, and not published
by an earlier run.

Everything is an equi-join or an aggregate that combines map-side. The
windows run over one row per (city, run) and over the calendar days of
the log, so none of them grows with the number of lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteomart.functions import (
    epoch_to_local,
    local_date,
    ntz_literal,
    offset_hours,
    surrogate_key,
    to_utc_wallclock,
)
from meteomart.operators.incremental import new_rows
from meteomart.operators.joins import bounded_broadcast
from meteomart.schemas import CDM_FACT, DEFAULT_WAVES, MEASURES, STG_TO_MEASURE

ALWAYS = datetime(1970, 1, 1)
NEVER = datetime(2999, 12, 31)


def succeeded_runs(runs: DataFrame, after: datetime | None = None) -> DataFrame:
    """``run_id``, ``run_hour`` and ``run_at`` (UTC wall clock) of succeeded runs."""
    ok = runs.where(F.col("status") == "succeeded").select(
        "run_id", "run_hour", to_utc_wallclock("as_of").alias("run_at")
    )
    return ok if after is None else ok.where(F.col("run_at") > ntz_literal(after))


def first_run_after(lines: DataFrame, ok: DataFrame, at: str) -> DataFrame:
    """Adds ``visible_at``: the first run of ``ok`` after ``at`` (null if none).

    Runs are grouped by UTC day into short sorted lists, and a calendar of
    the log's days carries the first run of the next day that has one, so
    each line needs only an equi-join on its landing day.
    """
    per_day = ok.groupBy(F.col("run_at").cast("date").alias("day")).agg(
        F.sort_array(F.collect_list("run_at")).alias("times")
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return lines.withColumn("visible_at", F.lit(None).cast("timestamp_ntz"))
    first_day = span["lo"] - timedelta(days=1)
    calendar = ok.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(span["hi"]))).alias("day")
    )
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = calendar.join(per_day, "day", "left").withColumn(
        "next_first", F.first(F.get(F.col("times"), 0), ignorenulls=True).over(later)
    )
    days = bounded_broadcast(days.withColumnRenamed("day", "_day"))
    landed_day = F.greatest(F.col(at).cast("date"), F.lit(first_day))
    j = lines.join(days, landed_day == F.col("_day"), "left")
    same_day = F.get(F.filter(F.col("times"), lambda t: t > F.col(at)), 0)
    return j.withColumn("visible_at", F.coalesce(same_day, F.col("next_first"))).select(
        *lines.columns, "visible_at"
    )


def offset_timeline(cities: DataFrame, lines: DataFrame, ok: DataFrame) -> DataFrame:
    """Each city's offset in its dimension over time, as intervals.

    The dimension at a run holds the last poll (highest ``poll_seq``) of
    the accepted lines that landed before it, or the stored value. Lines
    are first reduced to one row per (city, run they become visible at).
    Columns: ``city_id``, ``timezone``, ``from_at``, ``to_at`` (exclusive).
    """
    visible = first_run_after(
        lines.select("city_id", "poll_seq", "timezone", "landed_at"), ok, "landed_at"
    ).where(F.col("visible_at").isNotNull())
    polled = visible.groupBy("city_id", "visible_at").agg(
        F.max(F.struct("poll_seq", "timezone")).alias("top")
    )
    stored = cities.select(
        "city_id",
        ntz_literal(ALWAYS).alias("visible_at"),
        F.struct(F.lit(-(2**63)).cast("long").alias("poll_seq"), F.col("timezone")).alias("top"),
    )
    events = stored.unionByName(polled)
    upto = Window.partitionBy("city_id").orderBy("visible_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ordered = Window.partitionBy("city_id").orderBy("visible_at")
    current = events.withColumn("timezone", F.max("top").over(upto)["timezone"])
    changes = current.withColumn("_prev", F.lag("timezone").over(ordered)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("timezone"))
    )
    return changes.select(
        "city_id",
        "timezone",
        F.col("visible_at").alias("from_at"),
        F.coalesce(F.lead("visible_at").over(ordered), ntz_literal(NEVER)).alias("to_at"),
    )


def run_slots(ok: DataFrame, waves: Mapping[int, tuple[int, int]]) -> DataFrame:
    """Each run once per whole-hour offset of its wave, with the local day
    it publishes for that offset: ``date(run_at + hours) - 1``."""
    offsets = F.lit(None).cast("array<int>")
    for hour, (lo, hi) in waves.items():
        offsets = F.when(F.col("run_hour") == hour, F.sequence(F.lit(lo), F.lit(hi))).otherwise(offsets)
    expanded = ok.select("run_id", "run_hour", "run_at", F.explode(offsets).alias("hours"))
    day = F.date_sub(F.timestamp_add("HOUR", F.col("hours").cast("long"), F.col("run_at")).cast("date"), 1)
    return expanded.withColumn("date_local", day)


def replay_facts(
    stored_history: DataFrame,
    lines: DataFrame,
    cities: DataFrame,
    facts: DataFrame,
    runs: DataFrame,
    after: datetime,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
) -> DataFrame:
    """The facts each succeeded run after ``after`` adds, with its run.

    ``lines`` are accepted staged lines with ``landed_at``; an observation
    enters the history with the first of its lines to land, unless it was
    stored before. ``cities`` and ``facts`` are the stored dimension and
    mart. Columns: ``run_id``, ``run_at`` and the fact columns.
    """
    ok = succeeded_runs(runs, after)
    span = ok.agg(F.min("run_at").alias("lo"), F.max("run_at").alias("hi")).first()
    if span["lo"] is None:
        return facts.sparkSession.createDataFrame([], CDM_FACT).select(
            F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("timestamp_ntz").alias("run_at"), "*"
        )
    # A run publishes a local day within a day of its own date, and local
    # times lie within a day of UTC, so only that window of the stored
    # history and facts can take part.
    lo = datetime.combine(span["lo"].date() - timedelta(days=3), datetime.min.time())
    hi = datetime.combine(span["hi"].date() + timedelta(days=3), datetime.min.time())
    lo_sec = int((lo - ALWAYS).total_seconds())
    hi_sec = int((hi - ALWAYS).total_seconds())
    stored_history = stored_history.where(F.col("datetime_unix").between(lo_sec, hi_sec))
    facts = facts.where(F.col("datetime_local").between(ntz_literal(lo), ntz_literal(hi)))
    obs_cols = ["condition_id", *STG_TO_MEASURE, "sys_sunrise", "sys_sunset"]
    first = lines.groupBy("city_id", "dt").agg(
        F.min(F.struct("landed_at", "poll_seq", *obs_cols)).alias("_first")
    )
    stored_keys = stored_history.select("city_id", F.col("datetime_unix").alias("dt"))
    fresh = new_rows(first, stored_keys, ["city_id", "dt"]).select(
        surrogate_key("city_id", "dt").alias("observation_id"),
        "city_id",
        F.col("_first.condition_id").alias("condition_id"),
        F.col("dt").alias("datetime_unix"),
        *[F.col("_first")[s].alias(m) for s, m in STG_TO_MEASURE.items()],
        F.col("_first.sys_sunrise").alias("sunrise_datetime_unix"),
        F.col("_first.sys_sunset").alias("sunset_datetime_unix"),
        to_utc_wallclock(F.col("_first.landed_at")).alias("_landed"),
    )
    fresh = first_run_after(fresh, ok, "_landed").drop("_landed")
    old = stored_history.select(
        "observation_id", "city_id", "condition_id", "datetime_unix", *MEASURES,
        "sunrise_datetime_unix", "sunset_datetime_unix", ntz_literal(ALWAYS).alias("visible_at"),
    )
    history = new_rows(old.unionByName(fresh), facts.select("observation_id"), "observation_id")
    history = history.where(F.col("visible_at").isNotNull())

    timeline = offset_timeline(
        cities,
        lines.select("city_id", "poll_seq", "timezone", to_utc_wallclock("landed_at").alias("landed_at")),
        ok,
    )
    # Few rows a city: broadcast while they are few in all, so that a city with very many observations isn't one task's work.
    timeline = bounded_broadcast(timeline.checkpoint())
    offsets = bounded_broadcast(timeline.select("city_id", "timezone").distinct())
    cand = history.join(offsets, "city_id", "inner")
    cand = cand.withColumn("hours", offset_hours("timezone")).withColumn(
        "date_local", local_date(epoch_to_local("datetime_unix", "timezone"))
    )
    slots = bounded_broadcast(run_slots(ok, waves))
    cand = cand.join(slots, ["hours", "date_local"], "inner").where(F.col("visible_at") <= F.col("run_at"))
    valid = cand.join(timeline, ["city_id", "timezone"], "inner").where(
        (F.col("from_at") <= F.col("run_at")) & (F.col("run_at") < F.col("to_at"))
    )
    rest = ["city_id", "condition_id", "datetime_unix", "timezone", *MEASURES,
            "sunrise_datetime_unix", "sunset_datetime_unix"]
    chosen = valid.groupBy("observation_id").agg(
        F.min(F.struct("run_at", "run_id", *rest)).alias("_pick")
    ).select("observation_id", "_pick.*")
    return chosen.select(
        "run_id",
        "run_at",
        "observation_id",
        "city_id",
        "condition_id",
        epoch_to_local("datetime_unix", "timezone").alias("datetime_local"),
        *MEASURES,
        epoch_to_local("sunrise_datetime_unix", "timezone").alias("sunrise_datetime_local"),
        epoch_to_local("sunset_datetime_unix", "timezone").alias("sunset_datetime_local"),
    ).select("run_id", "run_at", *CDM_FACT.fieldNames())


def replay_daily(
    replayed: DataFrame,
    facts: DataFrame,
    daily: DataFrame,
    cities: DataFrame,
    lines: DataFrame,
    runs: DataFrame,
    after: datetime,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
) -> DataFrame:
    """The rollups each succeeded run after ``after`` adds, with its run.

    ``replayed`` is ``replay_facts``; ``facts`` and ``daily`` are the
    stored mart. A run rolls up the city-days of its wave's cities from its
    local day on that have facts and no rollup, so a city-day is rolled up
    by the run that published its first fact, or, when older stored facts
    exist, by the first run that serves the city and whose day is not
    later; the rollup covers the facts published until then.
    """
    from meteomart.operators.rollup import daily_rollup
    from meteomart.schemas import CDM_DAILY

    ok = succeeded_runs(runs, after)
    # Every replayed run is after ``after`` and rolls up days from its
    # local yesterday on, so no earlier city-day can be chosen: only the
    # stored facts and rollups from then on are read, whatever the mart's age.
    first_day = after.date() - timedelta(days=3)
    facts = facts.where(F.col("datetime_local") >= ntz_literal(first_day))
    daily = daily.where(F.col("date_local") >= F.lit(first_day))
    published = facts.select(*CDM_FACT.fieldNames(), ntz_literal(ALWAYS).alias("pub_at")).unionByName(
        replayed.select(*CDM_FACT.fieldNames(), F.col("run_at").alias("pub_at"))
    ).withColumn("date_local", local_date("datetime_local"))
    days = published.groupBy("city_id", "date_local").agg(F.min("pub_at").alias("first_pub"))
    days = new_rows(days, daily.select("city_id", "date_local"), ["city_id", "date_local"])

    by_fact = replayed.groupBy("city_id", local_date("datetime_local").alias("date_local")).agg(
        F.min(F.struct("run_at", "run_id")).alias("_run")
    )
    timeline = offset_timeline(
        cities,
        lines.select("city_id", "poll_seq", "timezone", to_utc_wallclock("landed_at").alias("landed_at")),
        ok,
    ).withColumn("hours", offset_hours("timezone"))
    served = timeline.join(bounded_broadcast(run_slots(ok, waves)), "hours", "inner").where(
        (F.col("from_at") <= F.col("run_at")) & (F.col("run_at") < F.col("to_at"))
    )
    first_served = served.groupBy("city_id").agg(
        F.min(F.struct("run_at", "run_id", F.col("date_local").alias("first_day"))).alias("_first")
    )
    j = days.join(by_fact, ["city_id", "date_local"], "left").join(first_served, "city_id", "left")
    stored_first = F.col("first_pub") == ntz_literal(ALWAYS)
    run_at = F.when(
        stored_first,
        F.when(F.col("_first.first_day") <= F.col("date_local"), F.col("_first.run_at")),
    ).otherwise(F.col("_run.run_at"))
    run_id = F.when(stored_first, F.col("_first.run_id")).otherwise(F.col("_run.run_id"))
    chosen = j.select("city_id", "date_local", run_at.alias("run_at"), run_id.alias("run_id")).where(
        F.col("run_at").isNotNull()
    )
    covered = published.join(bounded_broadcast(chosen.checkpoint()), ["city_id", "date_local"], "inner").where(
        F.col("pub_at") <= F.col("run_at")
    )
    rolled = daily_rollup(covered.select(*CDM_FACT.fieldNames(), "run_id", "run_at"), extra=["run_id", "run_at"])
    return rolled.select("run_id", "run_at", *CDM_DAILY.fieldNames())
