"""Observations in the order of time: hourly series, successive conditions, and values unlike their neighbours.

A city may report very often and for years, so no step puts all rows of a city
into one task: rows are ordered within a day or a few days, and what lies beyond
is looked up among one row a day or repeated for the neighbouring stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import epoch_to_utc

HOUR, DAY = 3600, 86400
MEASURED = ["temperature", "pressure", "humidity"]

#: Longest time between two observations that count as successive.
MAX_STEP = 6 * HOUR
#: How far an observation's neighbours are from it, and how many it needs.
NEIGHBOUR_SECONDS = 12 * HOUR
MIN_NEIGHBOURS = 4


def one_per_time(history: DataFrame, needed: list[str]) -> DataFrame:
    """``city_id``, ``datetime_unix`` and ``needed``, all known; the lowest ``observation_id`` of each city and time."""
    known = history.dropna(subset=["city_id", "datetime_unix", *needed])
    first = known.groupBy("city_id", "datetime_unix").agg(F.min(F.struct("observation_id", *needed)).alias("first"))
    return first.select("city_id", "datetime_unix", *[F.col("first")[name].alias(name) for name in needed])


def with_next(rows: DataFrame) -> DataFrame:
    """Adds ``next``, the city's next row in time as a struct; null for its last row.

    ``rows`` has one row for each ``city_id`` and ``datetime_unix``.
    """
    values = F.struct("datetime_unix", *[c for c in rows.columns if c not in ("city_id", "datetime_unix")])
    dated = rows.withColumn("_day", F.floor(F.col("datetime_unix") / DAY))
    days = dated.groupBy("city_id", "_day").agg(F.min(values).alias("_first"))
    days = days.select("city_id", "_day", F.lead("_first").over(Window.partitionBy("city_id").orderBy("_day")).alias("_following"))
    in_day = F.lead(values).over(Window.partitionBy("city_id", "_day").orderBy("datetime_unix"))
    return dated.withColumn("next", in_day).join(days, ["city_id", "_day"]).withColumn("next", F.coalesce("next", "_following")).drop("_day", "_following")


def hourly_values(history: DataFrame) -> DataFrame:
    """Each city's measures at every full hour from its first observation to its last, on straight lines between observations."""
    rows = with_next(one_per_time(history, MEASURED))
    at, after = F.col("datetime_unix"), F.col("next.datetime_unix")
    first, last = F.ceil(at / HOUR), F.ceil(F.coalesce(after, at + 1) / HOUR) - 1
    hours = rows.where(first <= last).withColumn("hour", F.explode(F.sequence(first * HOUR, last * HOUR, F.lit(HOUR).cast("bigint"))))
    part = F.coalesce((F.col("hour") - at) / (after - at), F.lit(0.0))
    own, following = (lambda name: F.col(name).cast("double")), (lambda name: F.col("next")[name].cast("double"))
    value = lambda name: own(name) + F.coalesce(part * (following(name) - own(name)), F.lit(0.0))
    return hours.select(
        "city_id",
        epoch_to_utc("hour").alias("hour_utc"),
        *[value(name).alias(name) for name in MEASURED],
        F.least(F.col("hour") - at, after - F.col("hour")).alias("distance_seconds"),
    )


def condition_steps(history: DataFrame) -> DataFrame:
    """How often each condition follows another one, or itself, within ``MAX_STEP``, and its share of all that follow."""
    rows = with_next(one_per_time(history, ["condition_id"])).where(F.col("next.datetime_unix") - F.col("datetime_unix") <= MAX_STEP)
    steps = rows.groupBy(F.col("condition_id").alias("from_condition_id"), F.col("next.condition_id").alias("to_condition_id")).agg(F.count("*").alias("steps"))
    all_steps = F.sum("steps").over(Window.partitionBy("from_condition_id"))
    return steps.withColumn("share", F.col("steps") / all_steps)


def median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of its two middle values."""
    size = F.size(values)
    at = lambda place: F.get(values, F.floor(place).cast("int")).cast("double")
    return (at((size - 1) / 2) + at(size / 2)) / 2


def unlike_neighbours(history: DataFrame, degrees: float = 5, spreads: float = 4) -> DataFrame:
    """Observations whose temperature is far from what the city reported in the 12 hours before and after.

    ``expected`` is the median of the neighbours, ``spread`` the median of their
    distances from it. An observation stands out if it differs by more than
    ``degrees`` and by more than ``spreads`` times the spread. Rows stand in
    their own day and, near its ends, in the next one's stretch too.
    """
    known = history.select("observation_id", "city_id", "datetime_unix", "temperature").dropna(subset=["city_id", "datetime_unix", "temperature"])
    at = F.col("datetime_unix")
    day = lambda shift: F.floor((at + shift) / DAY)
    stretches = known.withColumn("_day", F.explode(F.sequence(day(-NEIGHBOUR_SECONDS), day(NEIGHBOUR_SECONDS))))
    near = Window.partitionBy("city_id", "_day").orderBy("datetime_unix").rangeBetween(-NEIGHBOUR_SECONDS, NEIGHBOUR_SECONDS)
    own = stretches.withColumn("_all", F.sort_array(F.collect_list("temperature").over(near))).where(F.col("_day") == day(0))
    place = F.array_position("_all", F.col("temperature")).cast("int")
    others = F.concat(F.slice("_all", F.lit(1), place - 1), F.slice("_all", place + 1, F.size("_all")))
    judged = own.withColumn("_others", others).where(F.size("_others") >= MIN_NEIGHBOURS).withColumn("expected", median(F.col("_others")))
    distances = F.sort_array(F.transform("_others", lambda t: F.abs(t.cast("double") - F.col("expected"))))
    judged = judged.withColumn("spread", median(distances)).withColumn("_off", F.abs(F.col("temperature").cast("double") - F.col("expected")))
    # Temperatures have four places, so smaller differences are those of binary fractions.
    least = F.greatest(F.lit(float(degrees)), F.lit(float(spreads)) * F.col("spread"))
    return judged.where(F.col("_off") > least + 1e-7).select("observation_id", "city_id", "datetime_unix", "temperature", "expected", "spread")


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular hourly measures of every city in the logged history."""
    return hourly_values(spark.read.parquet(f"{tables_dir}/logged_history.parquet"))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the conditions in the logged history follow each other."""
    return condition_steps(spark.read.parquet(f"{tables_dir}/logged_history.parquet"))


def suspect_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the logged history that a faulty sensor may have made."""
    return unlike_neighbours(spark.read.parquet(f"{tables_dir}/logged_history.parquet"))
