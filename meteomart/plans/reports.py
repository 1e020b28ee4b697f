"""Reports over published facts and the history: winds, extremes, spells, the usual day, and load delays.

Each is a chain of aggregates that combine within tasks first, so a city with
very many rows is few rows before it is shuffled. Windows run over days, not facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import decimal_mean, epoch_to_utc, local_date
from meteomart.operators.joins import with_city

SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
#: Degrees that set a day apart from the usual, and days that make a spell.
SPELL_DEGREES = 2
SPELL_DAYS = 3


def wind_sector(speed: Column, direction: Column) -> Column:
    """One of eight sectors of 45 degrees, the first centred on north; ``calm`` without wind. Null if unknown."""
    number = F.floor((F.pmod(direction, F.lit(360).cast("decimal(10,4)")) + F.lit(22.5)) / 45) % 8
    return F.when(speed == 0, "calm").otherwise(F.get(F.array(*map(F.lit, SECTORS)), number.cast("int")))


def winds_by_sector(facts: DataFrame) -> DataFrame:
    """How often and how strongly the wind blows from each sector, by city."""
    known = facts.where("city_id is not null and wind_speed is not null").withColumn("sector", wind_sector(F.col("wind_speed"), F.col("wind_direction")))
    counts = known.where("sector is not null").groupBy("city_id", "sector").agg(
        F.count("*").alias("facts"), (F.sum("wind_speed").cast("double") / F.count("*")).alias("mean_speed"), F.max("wind_speed").alias("strongest")
    )
    share = F.col("facts") / F.sum("facts").over(Window.partitionBy("city_id"))
    return counts.select("city_id", "sector", "facts", share.alias("share"), "mean_speed", "strongest")


def extremes_by_country(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """The warmest and the coldest city of each country and local day, by the mean of the day; the lower id on a tie."""
    days = facts.where("temperature is not null").groupBy("city_id", local_date("datetime_local").alias("date_local")).agg(decimal_mean("temperature").alias("mean"))
    named = cities.withColumn("country_code", F.upper(F.trim("country_code"))).where("country_code <> ''")
    placed = with_city(days.where("date_local is not null"), named, ["country_code"])
    best = placed.groupBy("country_code", "date_local").agg(
        F.count("*").alias("cities"), F.max(F.struct("mean", (-F.col("city_id")).alias("id"))).alias("high"), F.min(F.struct("mean", "city_id")).alias("low")
    )
    return best.select(
        "country_code", "date_local", "cities",
        (-F.col("high.id")).alias("warmest_city_id"), F.col("high.mean").alias("highest"),
        F.col("low.city_id").alias("coldest_city_id"), F.col("low.mean").alias("lowest"),
    )


def spells(facts: DataFrame) -> DataFrame:
    """Stretches of successive days whose highest temperatures are all well above, or all below, the city's normal."""
    known = facts.where("city_id is not null and datetime_local is not null and temperature is not null")
    highs = known.groupBy("city_id", local_date("datetime_local").alias("date_local")).agg(F.max("temperature").alias("high"))
    normal = F.sum("high").over(Window.partitionBy("city_id")).cast("double") / F.count("*").over(Window.partitionBy("city_id"))
    off = F.col("high").cast("double") - F.col("normal")
    kind = F.when(off > SPELL_DEGREES, "warm").when(off < -SPELL_DEGREES, "cold")
    days = highs.withColumn("normal", normal).withColumn("kind", kind).where("kind is not null")
    # Successive days keep the same distance between their date and their place.
    place = F.row_number().over(Window.partitionBy("city_id", "kind").orderBy("date_local"))
    found = days.withColumn("start", F.date_sub("date_local", place)).groupBy("city_id", "kind", "start").agg(
        F.min("date_local").alias("first_date"), F.count("*").alias("days"), F.first("normal").alias("normal"), F.max("high").alias("top"), F.min("high").alias("bottom")
    )
    peak = F.when(F.col("kind") == "warm", F.col("top")).otherwise(F.col("bottom"))
    return found.where(F.col("days") >= SPELL_DAYS).select("city_id", "first_date", "kind", "days", "normal", peak.alias("peak"))


def usual_hours(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Low, middle and high temperature of each city and local hour: the 10th, 50th and 90th percentile.

    A percentile is a temperature that occurs, at most one in ``accuracy`` places off.
    """
    known = facts.where("city_id is not null and datetime_local is not null and temperature is not null")
    parts = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    hours = known.groupBy("city_id", F.hour("datetime_local").alias("hour")).agg(F.count("*").alias("facts"), parts.alias("parts"))
    return hours.select("city_id", "hour", "facts", *[F.col("parts")[k].alias(name) for k, name in enumerate(("low", "middle", "high"))])


def delays_by_day(history: DataFrame) -> DataFrame:
    """How long each UTC day's observations took to reach the history."""
    delay = (F.unix_seconds("loaded_at") - F.col("datetime_unix")).alias("delay")
    rows = history.select(local_date(epoch_to_utc("datetime_unix")).alias("date_utc"), delay).where("delay is not null")
    return rows.groupBy("date_utc").agg(
        F.count("*").alias("observations"),
        F.count_if(F.col("delay") <= 3600).alias("within_hour"),
        F.count_if(F.col("delay") <= 86400).alias("within_day"),
        F.expr("percentile_disc(0.5) within group (order by delay)").cast("bigint").alias("median_seconds"),
        F.max("delay").alias("slowest_seconds"),
    )


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winds of every city in the logged facts."""
    return winds_by_sector(spark.read.parquet(f"{tables_dir}/logged_facts.parquet"))


def country_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warmest and coldest cities in the logged facts."""
    return extremes_by_country(spark.read.parquet(f"{tables_dir}/logged_facts.parquet"), spark.read.parquet(f"{tables_dir}/stored_cities.parquet"))


def temperature_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warm and cold spells in the logged facts."""
    return spells(spark.read.parquet(f"{tables_dir}/logged_facts.parquet"))


def typical_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual course of a day in every city of the logged facts."""
    return usual_hours(spark.read.parquet(f"{tables_dir}/logged_facts.parquet"))


def load_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays of the logged history."""
    return delays_by_day(spark.read.parquet(f"{tables_dir}/logged_history.parquet"))
