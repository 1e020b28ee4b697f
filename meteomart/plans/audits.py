"""Audits of a published mart against the history it was built from.

Both are plain joins and aggregates: the history and the facts are
shuffled once on their join key, and every group is combined map-side, so
a city holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.functions import decimal_mean, epoch_to_local, local_date, offset_hours
from meteomart.operators.joins import with_city
from meteomart.schemas import DAILY_MEASURES, MEASURES

SUN = ["sunrise_datetime_local", "sunset_datetime_local"]


def publish_gaps(
    history: DataFrame,
    cities: DataFrame,
    facts: DataFrame,
    last_day: date,
    min_offset: int = 2,
    max_offset: int = 12,
) -> DataFrame:
    """City-days of published cities whose history did not all reach the facts.

    Each history row takes its city's current offset; cities whose whole
    hours fall outside ``min_offset..max_offset`` are never published and
    are left out, as are days after ``last_day``. One row per city-day with
    unpublished rows: ``observations`` (all rows of the day), ``missing``
    (rows without a fact) and ``whole_day`` (none of them published, as
    after a missed run; otherwise the rows arrived late).
    """
    # Redundant literal bound for the scan: with whole hours >= min_offset
    # the offset exceeds (min_offset - 1) hours, so later rows are local
    # days after last_day.
    horizon = (last_day - date(1970, 1, 1)).days * 86400 + 86400 - (min_offset - 1) * 3600
    scoped = history.select("observation_id", "city_id", "datetime_unix").where(F.col("datetime_unix") < horizon)
    j = with_city(scoped, cities, ["timezone"])
    day = local_date(epoch_to_local("datetime_unix", "timezone"))
    rows = j.where(offset_hours("timezone").between(min_offset, max_offset)).select(
        "observation_id", "city_id", day.alias("date_local")
    ).where(F.col("date_local") <= F.lit(last_day))
    published = facts.select("observation_id").dropDuplicates().withColumn("_published", F.lit(True))
    flagged = rows.join(published, "observation_id", "left")
    return (
        flagged.groupBy("city_id", "date_local")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count(F.when(F.col("_published").isNull(), F.lit(1))).alias("missing"),
        )
        .where(F.col("missing") > 0)
        .select(
            F.col("city_id").cast("long"),
            "date_local",
            "observations",
            "missing",
            (F.col("missing") == F.col("observations")).alias("whole_day"),
        )
    )


def recompute_daily(facts: DataFrame) -> DataFrame:
    """Daily means and earliest sun times per city-day, with the fact count."""
    return (
        facts.withColumn("date_local", local_date("datetime_local"))
        .groupBy("city_id", "date_local")
        .agg(
            *[decimal_mean(m).alias(m + "_daily") for m in MEASURES],
            *[F.min(c).alias(c) for c in SUN],
            F.count(F.lit(1)).alias("facts"),
        )
    )


def stale_daily_rollups(facts: DataFrame, daily: DataFrame) -> DataFrame:
    """City-days whose stored rollup disagrees with the facts now stored.

    ``status`` is ``missing`` (facts, no rollup), ``stale`` (a stored rollup
    differs in a daily measure or sun time; with several stored rows, any
    one differing) or ``orphan`` (a rollup without facts, ``facts`` 0).
    City-days that match give no row. Keys match null-safely, so a null
    city is compared like any other value.
    """
    compared = DAILY_MEASURES + SUN
    fresh = recompute_daily(facts).select(
        F.col("city_id").alias("_f_city"),
        F.col("date_local").alias("_f_day"),
        *[F.col(c).alias("_f_" + c) for c in compared],
        "facts",
    )
    stored = daily.select("city_id", "date_local", *compared, F.lit(True).alias("_stored"))
    cond = [
        stored["city_id"].eqNullSafe(fresh["_f_city"]),
        stored["date_local"].eqNullSafe(fresh["_f_day"]),
    ]
    j = stored.join(fresh, cond, "full_outer")
    differs = F.greatest(*[~F.col(c).eqNullSafe(F.col("_f_" + c)) for c in compared])
    has_facts = F.col("facts").isNotNull()
    has_stored = F.col("_stored").isNotNull()
    keyed = j.select(
        F.when(has_facts, F.col("_f_city")).otherwise(F.col("city_id")).alias("city_id"),
        F.when(has_facts, F.col("_f_day")).otherwise(F.col("date_local")).alias("date_local"),
        has_facts.alias("has_facts"),
        has_stored.alias("has_stored"),
        (has_facts & has_stored & differs).alias("differs"),
        F.coalesce(F.col("facts"), F.lit(0)).alias("facts"),
    )
    per_day = keyed.groupBy("city_id", "date_local").agg(
        F.max("has_facts").alias("has_facts"),
        F.max("has_stored").alias("has_stored"),
        F.max("differs").alias("differs"),
        F.max("facts").alias("facts"),
    )
    status = (
        F.when(~F.col("has_facts"), F.lit("orphan"))
        .when(~F.col("has_stored"), F.lit("missing"))
        .when(F.col("differs"), F.lit("stale"))
    )
    return per_day.select(
        F.col("city_id").cast("long"), "date_local", status.alias("status"), F.col("facts").cast("long")
    ).where(F.col("status").isNotNull())


def publish_slots(runs: DataFrame, waves=None) -> DataFrame:
    """One row per (run hour, whole-hour offset, published local day).

    A succeeded run at ``as_of`` publishes, for each offset ``h`` of its
    wave, the local day ``date(as_of + h hours) - 1``. ``first_run`` and
    ``last_run`` are the earliest and latest succeeded runs of that slot;
    a later run of the same slot is a rerun. The log has a few rows a day,
    and each run expands only to the offsets of its wave.
    """
    from meteomart.functions import to_utc_wallclock
    from meteomart.schemas import DEFAULT_WAVES

    waves = waves or DEFAULT_WAVES
    ok = runs.where(F.col("status") == "succeeded").select(
        "run_hour", to_utc_wallclock("as_of").alias("as_of_utc")
    )
    offsets = F.lit(None).cast("array<int>")
    for hour, (lo, hi) in waves.items():
        offsets = F.when(F.col("run_hour") == hour, F.sequence(F.lit(lo), F.lit(hi))).otherwise(offsets)
    expanded = ok.select("run_hour", "as_of_utc", F.explode(offsets).alias("hours"))
    day = F.date_sub(F.timestamp_add("HOUR", F.col("hours").cast("long"), F.col("as_of_utc")).cast("date"), 1)
    return (
        expanded.withColumn("published_day", day)
        .groupBy("run_hour", "hours", "published_day")
        .agg(F.min("as_of_utc").alias("first_run"), F.max("as_of_utc").alias("last_run"))
    )


def late_observations(observations: DataFrame, runs: DataFrame, waves=None) -> DataFrame:
    """Observations that landed after their local day's publish run.

    ``observations`` has ``city_id``, ``datetime_unix``, ``timezone`` (the
    offset the poll reported) and ``landed_at`` (when the row reached the
    history, an instant). ``status`` is ``rerun`` (landed between the first
    and the last succeeded run of its slot: a rerun added the fact, the
    rollup stayed stale), ``missed`` (after the last one: never published)
    or ``no_run`` (no run of its slot succeeded, within the days the log
    covers). Rows that landed in time give no row.
    """
    from meteomart.functions import to_utc_wallclock
    from meteomart.operators.joins import bounded_broadcast
    from meteomart.schemas import DEFAULT_WAVES

    waves = waves or DEFAULT_WAVES
    h = offset_hours("timezone")
    wave_hour = F.lit(None).cast("int")
    for hour, (lo, hi) in waves.items():
        wave_hour = F.when(h.between(lo, hi), F.lit(hour)).otherwise(wave_hour)
    rows = observations.select(
        F.col("city_id").cast("long").alias("city_id"),
        local_date(epoch_to_local("datetime_unix", "timezone")).alias("date_local"),
        epoch_to_local("datetime_unix", F.lit(0)).alias("datetime_utc"),
        to_utc_wallclock("landed_at").alias("landed_at"),
        wave_hour.alias("run_hour"),
        h.alias("hours"),
    ).where(F.col("run_hour").isNotNull())
    slots = publish_slots(runs, waves)
    span = runs.select(to_utc_wallclock("as_of").cast("date").alias("d")).agg(
        F.min("d").alias("first_day"), F.max("d").alias("last_day")
    ).first()
    if span["first_day"] is None:
        return rows.select(
            "city_id", "date_local", "datetime_utc", "landed_at",
            F.col("landed_at").alias("first_run"), F.col("landed_at").alias("last_run"),
            F.lit("no_run").alias("status"),
        ).where(F.lit(False))
    covered = rows.where(F.col("date_local").between(F.lit(span["first_day"]), F.lit(span["last_day"])))
    keyed = slots.withColumnRenamed("published_day", "date_local")
    j = covered.join(bounded_broadcast(keyed), ["run_hour", "hours", "date_local"], "left")
    status = (
        F.when(F.col("first_run").isNull(), F.lit("no_run"))
        .when(F.col("landed_at") > F.col("last_run"), F.lit("missed"))
        .when(F.col("landed_at") > F.col("first_run"), F.lit("rerun"))
    )
    return j.select(
        "city_id", "date_local", "datetime_utc", "landed_at", "first_run", "last_run", status.alias("status")
    ).where(F.col("status").isNotNull())


def city_changes(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """New city names and offsets that accepted polls report.

    The city dimension keeps only each city's last values; this keeps what
    it overwrites. One row per (city, attribute, value) that differs from
    the stored dimension: ``stored`` (the stored value, null for a city
    the dimension lacks), ``first_poll`` and ``polls``. Each line yields
    one item per attribute, reduced map-side, so a city polled very often
    adds no skew.
    """
    items = F.array(
        F.struct(F.lit("city_name").alias("attribute"), F.col("city_name").alias("value")),
        F.struct(F.lit("timezone").alias("attribute"), F.col("timezone").cast("string").alias("value")),
    )
    seen = (
        lines.select("city_id", "poll_seq", F.explode(items).alias("i"))
        .select("city_id", "poll_seq", "i.attribute", "i.value")
        .groupBy("city_id", "attribute", "value")
        .agg(F.min("poll_seq").alias("first_poll"), F.count(F.lit(1)).alias("polls"))
    )
    stored = cities.select(
        "city_id",
        F.explode(F.array(
            F.struct(F.lit("city_name").alias("attribute"), F.col("city_name").alias("stored")),
            F.struct(F.lit("timezone").alias("attribute"), F.col("timezone").cast("string").alias("stored")),
        )).alias("s"),
    ).select("city_id", "s.attribute", "s.stored")
    j = seen.join(stored, ["city_id", "attribute"], "left")
    return j.where(~F.col("value").eqNullSafe(F.col("stored"))).select(
        F.col("city_id").cast("long"), "attribute", "value", "stored", "first_poll", "polls"
    )


def unserved_cities(cities: DataFrame, waves=None) -> DataFrame:
    """Cities whose whole-hour offset lies in no publish wave, or is missing.

    Columns: ``city_id``, ``city_name``, ``timezone``, ``offset_hours``.
    """
    from meteomart.schemas import DEFAULT_WAVES

    waves = waves or DEFAULT_WAVES
    h = offset_hours("timezone")
    served = F.lit(False)
    for lo, hi in waves.values():
        served = served | h.between(lo, hi)
    return cities.where(~F.coalesce(served, F.lit(False))).select(
        F.col("city_id").cast("long").alias("city_id"), "city_name", "timezone", h.alias("offset_hours")
    )


def unpublished_cities(cities: DataFrame, history: DataFrame, waves=None) -> DataFrame:
    """Cities that no publish wave serves, with the history they hold.

    A run publishes only cities whose whole-hour offset lies in its wave,
    so a city outside every wave (or with no offset) reaches the
    dimensions but never the facts, and its observations pile up in the
    history unseen. One row per such city: ``city_id``, ``city_name``,
    ``timezone``, ``offset_hours``, ``observations`` and the UTC times of
    its first and last observation (null when it has none).

    The history is cut to those cities by a semi-join before anything is
    shuffled, and the per-city count combines map-side, so a city holding
    most of the rows adds no skew.
    """
    from meteomart.operators.joins import bounded_broadcast

    skipped = unserved_cities(cities, waves)
    rows = history.select(F.col("city_id").cast("long").alias("city_id"), "datetime_utc").join(
        bounded_broadcast(skipped.select("city_id")), "city_id", "left_semi"
    )
    held = rows.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("datetime_utc").alias("first_observed"),
        F.max("datetime_utc").alias("last_observed"),
    )
    return skipped.join(held, "city_id", "left").select(
        "city_id", "city_name", "timezone", "offset_hours",
        F.coalesce("observations", F.lit(0)).alias("observations"),
        "first_observed", "last_observed",
    )
