"""Storms that falling pressure announces, from a stream of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import epoch_to_utc
from meteomart.session import scratch_root
from meteomart.sources import fs

HOURS_6, DAY = 6 * 3600, 86400
#: Fall of pressure within six hours that is a warning.
FALL = 12


def collect_readings(stream: DataFrame, root: str) -> DataFrame:
    """Writes the known pressures of all new rows of ``stream`` under ``root``, and returns all that were ever written there.

    A call goes on where the last one ended, and repeats no batch. Late rows are
    written like all others, so storms can be judged anew with them.
    """
    readings = stream.select("city_id", "datetime_unix", "pressure").dropna()
    writer = readings.writeStream.format("parquet").option("path", f"{root}/readings").option("checkpointLocation", f"{root}/progress")
    writer.trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.read.schema(readings.schema).parquet(f"{root}/readings")


def announced_storms(readings: DataFrame) -> DataFrame:
    """Series of warnings of a city that follow each other within six hours.

    A reading stands in its own day and, in a day's last six hours, in the next
    day's stretch too, so that no task holds all readings of a city.
    """
    at = F.col("datetime_unix")
    day = F.floor(at / DAY)
    stretches = readings.withColumn("_day", F.explode(F.sequence(day, F.floor((at + HOURS_6) / DAY))))
    before = Window.partitionBy("city_id", "_day").orderBy("datetime_unix").rangeBetween(-HOURS_6, -1)
    falls = stretches.withColumn("fall", F.max("pressure").over(before) - F.col("pressure")).where((F.col("_day") == day) & (F.col("fall") >= FALL))
    # Times are whole seconds, so the half second lets warnings exactly six hours apart meet, and no others.
    series = F.session_window(F.timestamp_seconds("datetime_unix"), f"{HOURS_6} seconds 500 milliseconds")
    storms = falls.groupBy("city_id", series).agg(
        F.min("datetime_unix").alias("first"), F.max("datetime_unix").alias("last"), F.count("*").alias("warnings"), F.max("fall").alias("deepest_fall")
    )
    return storms.select("city_id", epoch_to_utc("first").alias("started_at"), epoch_to_utc("last").alias("ended_at"), "warnings", "deepest_fall")


def storm_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms in the logged history, read as a stream."""
    table = f"{tables_dir}/logged_history.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    stream = reader.parquet(table) if fs.is_dir(spark, table) else reader.option("pathGlobFilter", "logged_history.parquet").parquet(tables_dir)
    return announced_storms(collect_readings(stream, scratch_root(spark, "storms")))
