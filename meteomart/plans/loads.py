"""The seven loads as pure DataFrame functions.

``load_dds_cities``, ``load_dds_conditions``, ``load_cdm_dim_city``
and ``load_cdm_dim_condition`` return the whole new dimension;
``load_dds_observations``, ``load_cdm_facts`` and
``load_cdm_daily`` return the rows to append. ``stg`` is an
accepted staging batch (see ``accept_runs``) with optional values filled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.functions import (
    epoch_to_local,
    epoch_to_utc,
    in_previous_local_day,
    in_wave,
    local_date,
    ntz_literal,
    offset_hours,
    since_previous_local_day,
    surrogate_key,
)
from meteomart.operators.incremental import collapse_polls, new_rows, upsert
from meteomart.operators.joins import with_city
from meteomart.operators.rollup import daily_rollup
from meteomart.schemas import CDM_DAILY, CDM_FACT, DDS_OBSERVATIONS, DEFAULT_WAVES, MEASURES, STG_TO_MEASURE


def city_rows(stg: DataFrame) -> DataFrame:
    """The city attributes of each staged payload, with its ``poll_seq``."""
    return stg.select(
        "poll_seq",
        "city_id",
        "city_name",
        F.col("sys_country").alias("country_code"),
        F.col("coord_lon").alias("longitude"),
        F.col("coord_lat").alias("latitude"),
        "timezone",
    )


def condition_rows(stg: DataFrame) -> DataFrame:
    return stg.select(
        "poll_seq",
        "condition_id",
        F.col("condition_description").alias("condition_name"),
        F.col("condition_main").alias("main_condition_name"),
    )


def load_dds_cities(stg: DataFrame, cities: DataFrame) -> DataFrame:
    """Upserts each city's attributes from its last poll."""
    latest = collapse_polls(city_rows(stg), "city_id", keep="last").drop("poll_seq")
    return upsert(cities, latest, "city_id")


def load_dds_conditions(stg: DataFrame, conditions: DataFrame) -> DataFrame:
    """Upserts each condition's texts from its last poll."""
    latest = collapse_polls(condition_rows(stg), "condition_id", keep="last").drop("poll_seq")
    return upsert(conditions, latest, "condition_id")


def observation_rows(stg: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Staged payloads as history rows: three UTC timestamps and the key.

    ``extra`` columns of ``stg`` are carried along after the history columns.
    """
    return stg.select(
        surrogate_key("city_id", "dt").alias("observation_id"),
        "city_id",
        "condition_id",
        epoch_to_utc("dt").alias("datetime_utc"),
        F.col("dt").alias("datetime_unix"),
        *[F.col(s).alias(m) for s, m in STG_TO_MEASURE.items()],
        epoch_to_utc("sys_sunrise").alias("sunrise_datetime_utc"),
        F.col("sys_sunrise").alias("sunrise_datetime_unix"),
        epoch_to_utc("sys_sunset").alias("sunset_datetime_utc"),
        F.col("sys_sunset").alias("sunset_datetime_unix"),
        *extra,
    ).select(*DDS_OBSERVATIONS.fieldNames(), *extra)


OBSERVED = ["poll_seq", "city_id", "dt", *STG_TO_MEASURE, "condition_id", "sys_sunrise", "sys_sunset"]


def load_dds_observations(stg: DataFrame, history: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Observations not stored yet; the first poll of a (city, dt) wins, on a tie the lowest temperature.

    Only the columns the history keeps are carried into the collapse, which
    sorts and shuffles whole rows.
    """
    cols = OBSERVED + [c for c in extra if c not in OBSERVED]
    first = collapse_polls(stg.select(*cols), ["city_id", "dt"], keep="first")
    stored = history.select("city_id", F.col("datetime_unix").alias("dt"))
    return observation_rows(new_rows(first, stored, ["city_id", "dt"]), extra)


def load_cdm_dim_city(cities: DataFrame, dim: DataFrame) -> DataFrame:
    """Upserts every city with its offset in whole hours."""
    src = cities.select(
        "city_id",
        "city_name",
        "country_code",
        "longitude",
        "latitude",
        offset_hours("timezone").alias("utc_offset"),
    )
    return upsert(dim, src, "city_id")


def load_cdm_dim_condition(conditions: DataFrame, dim: DataFrame) -> DataFrame:
    return upsert(dim, conditions.select(*dim.columns), "condition_id")


def _as_of(as_of: datetime) -> datetime:
    if as_of.tzinfo is not None:
        from datetime import timezone

        as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
    return as_of


def utc_window(as_of: datetime, run_hour: int, waves: Mapping[int, tuple[int, int]]):
    """UTC bounds that contain every observation the run can publish.

    A redundant literal range that lets the history scan skip files and
    partitions; the exact test is per city. Offsets round toward zero, so
    one extra hour is allowed on each side.
    """
    lo_h, hi_h = waves[run_hour]
    as_of = _as_of(as_of)
    first_day = (as_of + timedelta(hours=lo_h)).date() - timedelta(days=1)
    last_day = (as_of + timedelta(hours=hi_h)).date()
    start = datetime.combine(first_day, datetime.min.time()) - timedelta(hours=hi_h + 1)
    end = datetime.combine(last_day, datetime.min.time()) - timedelta(hours=lo_h - 1)
    return start, end


def fact_rows(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """History rows with the city's offset as local-time facts."""
    return joined.select(
        "observation_id",
        "city_id",
        "condition_id",
        epoch_to_local("datetime_unix", "timezone").alias("datetime_local"),
        *MEASURES,
        epoch_to_local("sunrise_datetime_unix", "timezone").alias("sunrise_datetime_local"),
        epoch_to_local("sunset_datetime_unix", "timezone").alias("sunset_datetime_local"),
        *extra,
    ).select(*CDM_FACT.fieldNames(), *extra)


def _epoch(utc: datetime) -> int:
    return int(utc.replace(tzinfo=timezone.utc).timestamp())


def load_cdm_facts(
    history: DataFrame,
    cities: DataFrame,
    facts: DataFrame,
    as_of: datetime,
    run_hour: int | None = None,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The wave's observations of the previous local day not yet published.

    ``run_hour`` defaults to the hour of ``as_of``; an hour without a wave
    publishes nothing. Local times use each city's current offset.
    """
    as_of = _as_of(as_of)
    hour = as_of.hour if run_hour is None else run_hour
    if hour not in waves:
        empty = fact_rows(history.withColumn("timezone", F.lit(0)), extra)
        return empty.where(F.lit(False))
    start, end = utc_window(as_of, hour, waves)
    scoped = history.where(F.col("datetime_unix").between(_epoch(start), _epoch(end)))
    if "utc_date" in history.columns:
        scoped = scoped.where(F.col("utc_date").between(F.lit(start.date()), F.lit(end.date())))
    j = with_city(scoped, cities, ["timezone"])
    h = offset_hours("timezone")
    local = epoch_to_local("datetime_unix", "timezone")
    picked = j.where(in_wave(h, hour, waves) & in_previous_local_day(local, h, ntz_literal(as_of)))
    # A published fact of one of these rows has a local time within a day
    # of its UTC time (offsets stay under 24 hours), so only that window of
    # the facts is read for the anti-join.
    lo, hi = start - timedelta(days=1), end + timedelta(days=1)
    published = facts.where(F.col("datetime_local").between(ntz_literal(lo), ntz_literal(hi)))
    if "local_date" in facts.columns:
        published = published.where(F.col("local_date").between(F.lit(lo.date()), F.lit(hi.date())))
    return fact_rows(new_rows(picked, published, "observation_id"), extra)


def load_cdm_daily(
    facts: DataFrame,
    dim_city: DataFrame,
    daily: DataFrame,
    as_of: datetime,
    run_hour: int | None = None,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
) -> DataFrame:
    """Rollups of the wave's city-days from yesterday on that have none yet.

    A stored rollup is never revised, so facts added to a rolled-up day
    later leave it stale.
    """
    as_of = _as_of(as_of)
    hour = as_of.hour if run_hour is None else run_hour
    if hour not in waves:
        return facts.sparkSession.createDataFrame([], CDM_DAILY)
    lo_h, _ = waves[hour]
    floor_day = (as_of + timedelta(hours=lo_h - 1)).date() - timedelta(days=1)
    scoped = facts.where(F.col("datetime_local") >= ntz_literal(floor_day))
    if "local_date" in facts.columns:
        scoped = scoped.where(F.col("local_date") >= F.lit(floor_day))
    j = with_city(scoped, dim_city, ["utc_offset"])
    picked = j.where(
        in_wave("utc_offset", hour, waves)
        & since_previous_local_day("datetime_local", "utc_offset", ntz_literal(as_of))
    ).withColumn("date_local", local_date("datetime_local"))
    rolled = daily.where(F.col("date_local") >= F.lit(floor_day))
    todo = new_rows(picked, rolled, ["city_id", "date_local"])
    return daily_rollup(todo.drop("date_local", "utc_offset")).select(*CDM_DAILY.fieldNames())
