"""Aggregations of the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteomart.functions import decimal_mean, local_date, surrogate_key
from meteomart.schemas import MEASURES


def daily_rollup(facts: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per city and local date (and ``extra`` columns, which must
    be the same for every fact of a city-day).

    Each measure is an unweighted mean rounded half away from zero to
    4 places (also temperature_min/max, rain, snow and wind direction);
    sunrise and sunset are the earliest of the day. Partial aggregation
    happens before the shuffle, so a hot city adds no skew.
    """
    day = facts.withColumn("date_local", local_date("datetime_local"))
    return (
        day.groupBy("city_id", "date_local", *(extra or []))
        .agg(
            *[decimal_mean(m).alias(m + "_daily") for m in MEASURES],
            F.min("sunrise_datetime_local").alias("sunrise_datetime_local"),
            F.min("sunset_datetime_local").alias("sunset_datetime_local"),
        )
        .select(
            surrogate_key("city_id", F.unix_date("date_local")).alias("rollup_id"),
            "*",
        )
    )
