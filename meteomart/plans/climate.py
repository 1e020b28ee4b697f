"""Monthly climate of each city, from published facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import local_date
from meteomart.operators.joins import bounded_broadcast


def climate_by_month(facts: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per city and month of local time, for facts that have both.

    ``mean_temperature`` is the mean of the daily means, so that a day with
    many reports weighs no more than another. Extremes carry the earliest time
    they were reached. A day is wet if any fact of it has rain or snow.
    ``condition`` names the most frequent condition, the lowest id on a tie.
    ``conditions`` holds ids in its first column and names in its second.
    Facts are added up by day before the shuffle, so that a city with very
    many of them doesn't burden one task.
    """
    known = facts.where(F.col("city_id").isNotNull() & F.col("datetime_local").isNotNull()).withColumn("date_local", local_date("datetime_local"))
    month = F.trunc("date_local", "month").alias("month")
    measured = F.col("temperature").isNotNull()
    below = (-F.col("temperature")).alias("below")
    days = known.groupBy("city_id", "date_local").agg(
        (F.sum("temperature").cast("double") / F.nullif(F.count("temperature"), F.lit(0))).alias("mean"),
        F.min(F.when(measured, F.struct("temperature", "datetime_local"))).alias("low"),
        F.min(F.when(measured, F.struct(below, "datetime_local", "temperature"))).alias("high"),
        F.count_if((F.col("precipitation_rain") > 0) | (F.col("precipitation_snow") > 0)).alias("wet"),
    )
    months = days.groupBy("city_id", month).agg(
        F.count("*").alias("days"),
        F.avg("mean").alias("mean_temperature"),
        F.min("low").alias("low"),
        F.min("high").alias("high"),
        F.count_if(F.col("wet") > 0).alias("wet_days"),
    )
    seen = known.where(F.col("condition_id").isNotNull()).groupBy("city_id", month, "condition_id").agg(F.count("*").alias("times"))
    usual = seen.groupBy("city_id", "month").agg(F.min(F.struct(-F.col("times"), F.col("condition_id").alias("id"))).alias("most"))
    names = conditions.select(F.col(conditions.columns[0]).alias("id"), F.col(conditions.columns[1]).alias("condition"))
    named = usual.select("city_id", "month", "most.id").join(bounded_broadcast(names), "id", "left")
    return months.join(named, ["city_id", "month"], "left").select(
        "city_id",
        "month",
        "days",
        "mean_temperature",
        F.col("low.temperature").alias("lowest"),
        F.col("low.datetime_local").alias("lowest_at"),
        F.col("high.temperature").alias("highest"),
        F.col("high.datetime_local").alias("highest_at"),
        "wet_days",
        "condition",
    )


def monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The climate of every city and month in the logged warehouse."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return climate_by_month(read("logged_facts"), read("stored_conditions"))
