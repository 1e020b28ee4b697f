"""Rebuilding the mart from the whole history, and comparing rollups with stored ones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import epoch_to_local, local_date, offset_hours
from meteomart.operators.joins import with_city
from meteomart.operators.rollup import daily_rollup
from meteomart.plans.inputs import read_input
from meteomart.schemas import DAILY_MEASURES, MEASURES
from meteomart.session import scratch_root
from meteomart.sources.tables import Warehouse

FACTS, ROLLUPS = "cdm_facts", "cdm_daily"
SUN = ["sunrise_datetime_local", "sunset_datetime_local"]
LAST_PUBLISHED_DAY = date(2024, 3, 1)


def against_stored(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Every city-day of two sets of rollups, with how they compare.

    ``fresh`` has one rollup for each city-day at most; ``stored`` may have
    several. Null cities and dates match each other. Returns ``fresh`` (its
    measures and sun times, or null), ``is_stored``, and ``differs``: whether
    any stored rollup has other values than the fresh one. As all stored
    rollups are equal to the fresh one exactly if the least and the greatest
    of them are, one aggregate does it, without a join.
    """
    side = lambda df, name: df.select("city_id", "date_local", F.struct(*DAILY_MEASURES, *SUN).alias(name))
    both = side(fresh, "fresh").unionByName(side(stored, "stored"), allowMissingColumns=True)
    days = both.groupBy("city_id", "date_local").agg(
        F.max("fresh").alias("fresh"), F.min("stored").alias("least"), F.max("stored").alias("greatest")
    )
    return days.select(
        "city_id",
        "date_local",
        "fresh",
        F.col("least").isNotNull().alias("is_stored"),
        ((F.col("least") != F.col("fresh")) | (F.col("greatest") != F.col("fresh"))).alias("differs"),
    )


def publishable_facts(history: DataFrame, cities: DataFrame, waves: DataFrame, last_day: date) -> DataFrame:
    """The facts of all local days up to ``last_day``, for the cities that any wave serves."""
    hours = waves.where("min_offset_hours <= max_offset_hours").select(
        F.explode(F.sequence("min_offset_hours", "max_offset_hours")).alias("hours")
    )
    served = cities.withColumn("hours", offset_hours("timezone")).join(hours, "hours", "left_semi")
    # No offset reaches a day, so later rows can't fall on a local day up to last_day.
    end = ((last_day - date(1970, 1, 1)).days + 2) * 86400
    rows = with_city(history.where(F.col("datetime_unix") < end), served, ["timezone"])
    local = lambda name: epoch_to_local(name, "timezone")
    return rows.select(
        "observation_id",
        "city_id",
        "condition_id",
        local("datetime_unix").alias("datetime_local"),
        *MEASURES,
        local("sunrise_datetime_unix").alias("sunrise_datetime_local"),
        local("sunset_datetime_unix").alias("sunset_datetime_local"),
    ).where(local_date("datetime_local") <= F.lit(last_day))


def rebuild_mart(mart: Warehouse, history: DataFrame, cities: DataFrame, waves: DataFrame, last_day: date) -> DataFrame:
    """Empties the facts and rollups of ``mart``, fills them from the whole history, and returns the new rollups.

    Publish runs go on from the refilled tables. Readers see the old tables, then
    empty ones, then the new ones; a call that failed is simply repeated. What
    this process wrote and the call replaced is removed at the end.
    """
    mart.reset([FACTS, ROLLUPS])
    mart.replace(publishable_facts(history, cities, waves, last_day), FACTS)
    mart.replace(daily_rollup(mart.read(FACTS)), ROLLUPS)
    mart.clean([FACTS, ROLLUPS], keep=0)
    return mart.read(ROLLUPS)


def rollup_changes(rollups: DataFrame, facts: DataFrame, daily: DataFrame) -> DataFrame:
    """Each city-day of new ``rollups`` or stored ones (``daily``), with the number of its facts.

    ``change`` is ``added``, ``revised``, ``same``, or ``dropped`` for a stored
    rollup without facts. Stored rollups without city or date are left out.
    """
    keyed = daily.where(F.col("city_id").isNotNull() & F.col("date_local").isNotNull())
    counts = facts.groupBy("city_id", local_date("datetime_local").alias("date_local")).agg(F.count("*").alias("facts"))
    change = (
        F.when(F.col("fresh").isNull(), "dropped")
        .when(~F.col("is_stored"), "added")
        .when(F.col("differs"), "revised")
        .otherwise("same")
    )
    return against_stored(rollups, keyed).join(counts, ["city_id", "date_local"], "left").select(
        "city_id",
        "date_local",
        change.alias("change"),
        F.coalesce("facts", F.lit(0)).alias("facts"),
        *[F.col("fresh")[name].alias(name) for name in DAILY_MEASURES + SUN],
    )


def mart_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mends missed runs, late rows and stale rollups of the stored mart, in a new copy of it."""
    read = lambda name: read_input(spark, tables_dir, name)
    mart, daily = Warehouse(spark, scratch_root(spark, "mart-rebuild")), read("stored_daily")
    mart.replace(read("stored_facts"), FACTS)
    mart.replace(daily, ROLLUPS)
    rollups = rebuild_mart(mart, read("stored_observations"), read("stored_cities"), read("publish_waves"), LAST_PUBLISHED_DAY)
    return rollup_changes(rollups, mart.read(FACTS), daily)
