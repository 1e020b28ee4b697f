"""Publishing the runs of a log on a mart, and going on with them after the mart was reset."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import local_date, ntz_literal, to_utc_wallclock
from meteomart.operators.incremental import new_rows
from meteomart.operators.rollup import daily_rollup
from meteomart.plans.log_audit import published_rows
from meteomart.plans.rebuild import FACTS, ROLLUPS, SUN, rebuild_mart
from meteomart.schemas import DAILY_MEASURES
from meteomart.session import checkpoint_dir, scratch_root
from meteomart.sources.tables import Warehouse

RESET_AT = datetime(2024, 3, 15, 12)


def publish_logged(mart: Warehouse, history: DataFrame, cities: DataFrame, runs: DataFrame, waves: DataFrame) -> DataFrame:
    """Adds the facts and rollups that the runs of a log publish, in one pass over the history.

    A run adds what the mart lacks of its cities' last local day, and then rolls
    up the days that have no rollup, so a rollup covers the facts of the first run
    that published any. Returns the number of ``facts`` each new rollup covers.
    """
    checkpoint_dir(mart.spark)
    due = published_rows(new_rows(history, mart.read(FACTS), "observation_id"), cities, runs, waves).checkpoint()
    day = ["city_id", "date_local"]
    dated = due.withColumn("date_local", local_date("datetime_local"))
    first = new_rows(dated, mart.read(ROLLUPS), day).groupBy(*day, "run_at").agg(F.count("*").alias("facts"))
    first = first.groupBy(*day).agg(F.min(F.struct("run_at", "facts")).alias("first")).select(*day, "first.*").checkpoint()
    covered = daily_rollup(due, extra=["run_at"]).join(first, [*day, "run_at"], "left_semi")
    mart.append(due, FACTS)
    mart.append(covered, ROLLUPS)
    return first.select(*day, "facts")


def reset_and_continue(mart: Warehouse, history: DataFrame, cities: DataFrame, runs: DataFrame, waves: DataFrame, reset_at: datetime) -> DataFrame:
    """Publishes the runs up to ``reset_at``, refills the mart from the history known then, and publishes the later runs.

    The refill covers all local days before that of ``reset_at``, also those that
    a run missed. Returns the mart's rollups with the number of facts they cover.
    """
    late = to_utc_wallclock("as_of") > ntz_literal(reset_at)
    publish_logged(mart, history, cities, runs.where(~late), waves)

    known = history.where(to_utc_wallclock("loaded_at") < ntz_literal(reset_at))
    known = known.withColumnsRenamed({"sunrise_unix": "sunrise_datetime_unix", "sunset_unix": "sunset_datetime_unix"})
    then = F.when(to_utc_wallclock("changed_at") > ntz_literal(reset_at), F.col("former_timezone")).otherwise(F.col("timezone"))
    rebuild_mart(mart, known, cities.withColumn("timezone", then), waves, reset_at.date() - timedelta(days=1))
    refilled = mart.read(FACTS).groupBy("city_id", local_date("datetime_local").alias("date_local")).agg(F.count("*").alias("facts")).checkpoint()

    later = publish_logged(mart, history, cities, runs.where(late), waves)
    return mart.read(ROLLUPS).join(refilled.unionByName(later), ["city_id", "date_local"])


def publish_after_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups of the logged warehouse as they stand if its mart is reset in mid-month and publishing goes on."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    mart = Warehouse(spark, scratch_root(spark, "mart-reset"))
    rollups = reset_and_continue(mart, read("logged_history"), read("logged_cities"), read("publish_runs"), read("publish_waves"), RESET_AT)
    return rollups.select("city_id", "date_local", "facts", *DAILY_MEASURES, *SUN)
