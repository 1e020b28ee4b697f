"""Comparing a stored mart with what its logged publish runs must have left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import epoch_to_local, local_date, offset_hours, to_utc_wallclock
from meteomart.operators.joins import bounded_broadcast, with_city
from meteomart.operators.rollup import daily_rollup
from meteomart.plans.rebuild import against_stored
from meteomart.schemas import MEASURES

FACT_COLUMNS = ["city_id", "condition_id", "datetime_local", *MEASURES, "sunrise_datetime_local", "sunset_datetime_local"]


def run_times(runs: DataFrame, waves: DataFrame) -> DataFrame:
    """The succeeded runs that publish each local day of each whole-hour offset, in order."""
    served = runs.where(F.col("status") == "succeeded").join(
        waves.where("min_offset_hours <= max_offset_hours"), "run_hour"
    ).select("as_of", F.explode(F.sequence("min_offset_hours", "max_offset_hours")).alias("hours"))
    today = local_date(F.timestamp_add("HOUR", F.col("hours").cast("long"), to_utc_wallclock("as_of")))
    return served.groupBy("hours", F.date_sub(today, 1).alias("day")).agg(F.sort_array(F.collect_set("as_of")).alias("times"))


def published_rows(history: DataFrame, cities: DataFrame, runs: DataFrame, waves: DataFrame) -> DataFrame:
    """The facts that the logged runs add to an empty mart, with ``run_at``, the run that added each.

    A run sees the rows loaded before it, under the offset each city had then.
    A row is looked up under its city's former and present offset in the short
    table of runs, so the history isn't shuffled.
    """
    slots = bounded_broadcast(run_times(runs, waves))
    rows = with_city(history, cities, ["timezone", "former_timezone", "changed_at"])

    def first_run(rows: DataFrame, offset: str, name: str, in_force) -> DataFrame:
        keys = slots.select("hours", "day", F.col("times").alias("_times"))
        day = local_date(epoch_to_local("datetime_unix", offset))
        found = rows.join(keys, (offset_hours(offset) == keys["hours"]) & (day == keys["day"]), "left")
        times = F.filter("_times", lambda at: (at > F.col("loaded_at")) & in_force(at))
        return found.withColumn(name, F.get(times, 0)).drop("hours", "day", "_times")

    changed = F.col("changed_at")
    rows = first_run(rows, "former_timezone", "_former_run", lambda at: at < changed)
    rows = first_run(rows, "timezone", "_present_run", lambda at: changed.isNull() | (at >= changed))
    rows = rows.withColumn("run_at", F.coalesce("_former_run", "_present_run")).where(F.col("run_at").isNotNull())
    offset = F.when(F.col("_former_run").isNotNull(), F.col("former_timezone")).otherwise(F.col("timezone"))
    return rows.select(
        "observation_id",
        "city_id",
        "condition_id",
        epoch_to_local("datetime_unix", offset).alias("datetime_local"),
        *MEASURES,
        epoch_to_local("sunrise_unix", offset).alias("sunrise_datetime_local"),
        epoch_to_local("sunset_unix", offset).alias("sunset_datetime_local"),
        "run_at",
    )


def differing_days(published: DataFrame, facts: DataFrame, daily: DataFrame) -> DataFrame:
    """City-days whose stored facts or rollup are not what ``published`` leaves.

    A run rolls up a city-day as soon as it publishes a fact of it and never
    revises it, so the rollup covers the facts of the day's first run. Facts
    are added up for each run before the first one is chosen, which keeps a
    city with very many facts from burdening one task.
    """
    side = lambda df, name: df.select("observation_id", F.struct(*FACT_COLUMNS).alias(name))
    pairs = side(published, "due").join(side(facts, "stored"), "observation_id", "full_outer")
    missing, extra = F.col("stored").isNull(), F.col("due").isNull()
    placed = F.coalesce("due", "stored")
    fact_days = pairs.where(missing | extra | (F.col("due") != F.col("stored"))).groupBy(
        placed["city_id"].alias("city_id"), local_date(placed["datetime_local"]).alias("date_local")
    ).agg(
        F.count_if(missing).alias("missing_facts"),
        F.count_if(extra).alias("extra_facts"),
        F.count_if(~missing & ~extra).alias("changed_facts"),
    )

    by_run = daily_rollup(published, extra=["run_at"])
    values = [name for name in by_run.columns if name not in ("city_id", "date_local", "run_at")]
    due = by_run.groupBy("city_id", "date_local").agg(F.min(F.struct("run_at", *values)).alias("first")).select("city_id", "date_local", "first.*")
    status = (
        F.when(~F.col("is_stored"), "missing")
        .when(F.col("fresh").isNull(), "extra")
        .when(F.col("differs"), "changed")
        .otherwise("same")
    )
    rollup_days = against_stored(due, daily).select("city_id", "date_local", status.alias("rollup"))

    counts = ["missing_facts", "extra_facts", "changed_facts"]
    days = fact_days.unionByName(rollup_days, allowMissingColumns=True).groupBy("city_id", "date_local").agg(
        *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counts],
        F.coalesce(F.max("rollup"), F.lit("none")).alias("rollup"),
    )
    return days.where((F.col("rollup") != "same") | (F.greatest(*counts) > 0))


def replay_vs_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days of the logged warehouse that later damage or a fault in publishing has changed."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    published = published_rows(read("logged_history"), read("logged_cities"), read("publish_runs"), read("publish_waves"))
    return differing_days(published, read("logged_facts"), read("logged_daily"))
