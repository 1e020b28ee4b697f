"""Named jobs over a folder of input tables, one function per job.

Each takes ``(spark, tables_dir)``, where ``tables_dir`` holds
one ``<feed>_payloads`` (landed responses) and the warehouse state that
existed before them (``stored_cities``, ``stored_conditions``,
``stored_observations``, ``stored_facts``, ``stored_daily``), plus the
``publish_runs`` log, each as ``<name>.parquet``. They return DataFrames;
the jobs that write use a fresh folder under the checkpoint folder.

The publish jobs replay the next scheduled runs after the stored mart:
its last published local day is 2024-03-01, so the runs of 2024-03-02 at
17:15 and 22:15 UTC come next, and the range publish covers every day of
the polls after that.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators.checks import missing_references, key_violations as find_key_violations
from meteomart.operators.incremental import accept_runs, dedupe_landed, new_rows, problem_runs
from meteomart.operators.payloads import default_optionals, stage, validate_payloads
from meteomart.plans import audits
from meteomart.plans.inputs import SEEDS, landing, read_input, read_landing
from meteomart.plans.loads import (
    load_cdm_dim_city,
    load_cdm_dim_condition,
    load_cdm_facts,
    load_cdm_daily,
    load_dds_cities,
    load_dds_observations,
    load_dds_conditions,
)
from meteomart.plans.pipeline import ingest, orphan_rows, publish, publish_range as range_publish
from meteomart.schemas import CDM_DAILY, CDM_DIM_CITY, CDM_DIM_CONDITION, DDS_OBSERVATIONS, DEFAULT_WAVES, STG
from meteomart.session import checkpoint_dir, scratch_root
from meteomart.sources import fs
from meteomart.sources.payloads import spread
from meteomart.sources.tables import Warehouse

LAST_PUBLISHED_DAY = date(2024, 3, 1)
RUN_17 = datetime(2024, 3, 2, 17, 15, 0)
RUN_22 = datetime(2024, 3, 2, 22, 15, 0)
RANGE_FIRST = date(2024, 3, 2)

def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line, parsed and flagged, with lineage cut.

    Redelivered copies of a line repeat its ``poll_seq`` and body, so the
    loads' own collapsing absorbs them and they are not removed here.

    Three loads and the checks read it, so it is checkpointed once (a
    reliable checkpoint in the shared folder, like a staging table).
    """
    checkpoint_dir(spark)
    landed, conditions = read_landing(spark, tables_dir)
    return stage(spread(landed), conditions=conditions).drop("body").checkpoint()


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return default_optionals(accept_runs(_staged(spark, tables_dir), "reject_run"))


def _near(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored history rows within the accepted lines' span of ``dt``.

    Only these can match a line on (city, dt), so the loads' anti-joins
    read the batch's few days of the history, not all of it; the bound
    reaches the Parquet scan as a pushed filter.
    """
    span = accepted.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if span["lo"] is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("datetime_unix").between(span["lo"], span["hi"]))


def stage_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed payloads as flat staging rows, one per ``poll_seq``."""
    good, _ = validate_payloads(_staged(spark, tables_dir), on_invalid="quarantine")
    return default_optionals(dedupe_landed(good)).select(*STG.fieldNames())


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payloads that fail validation: ``poll_seq``, ``run_id``, ``reason``."""
    staged = dedupe_landed(_staged(spark, tables_dir))
    _, bad = validate_payloads(staged, on_invalid="quarantine")
    return bad


def rejected_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector runs a run-by-run load rejects, with each problem found."""
    return problem_runs(_staged(spark, tables_dir)).distinct()


def _loaded_dims(spark: SparkSession, tables_dir: str, accepted: DataFrame):
    cities = load_dds_cities(accepted, read_input(spark, tables_dir, "stored_cities"))
    conditions = load_dds_conditions(accepted, read_input(spark, tables_dir, "stored_conditions"))
    return cities, conditions


def dds_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension after loading every accepted run."""
    return _loaded_dims(spark, tables_dir, _accepted(spark, tables_dir))[0]


def dds_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The condition dimension after loading every accepted run."""
    return _loaded_dims(spark, tables_dir, _accepted(spark, tables_dir))[1]


def dds_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows the accepted runs add: unseen (city, dt), first poll wins."""
    accepted = _accepted(spark, tables_dir)
    return load_dds_observations(accepted, _near(read_input(spark, tables_dir, "stored_observations"), accepted))


def cdm_dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's city dimension, offsets in whole hours."""
    empty = spark.createDataFrame([], CDM_DIM_CITY)
    return load_cdm_dim_city(dds_cities(spark, tables_dir), empty)


def cdm_dim_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's condition dimension."""
    empty = spark.createDataFrame([], CDM_DIM_CONDITION)
    return load_cdm_dim_condition(dds_conditions(spark, tables_dir), empty)


class _Replay:
    """History and dimensions after ingesting the polls, built once.

    The dimensions are small and read by every join of the publish, so
    they are checkpointed; the history stays a lazy union of the stored
    rows and the new ones.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        accepted = _accepted(spark, tables_dir)
        stored = read_input(spark, tables_dir, "stored_observations")
        cities, conditions = _loaded_dims(spark, tables_dir, accepted)
        self.cities = cities.checkpoint()
        self.conditions = conditions
        # The rows an ingest would append: materialized once, like the append.
        self.new_history = load_dds_observations(accepted, _near(stored, accepted)).checkpoint()
        self.history = stored.unionByName(self.new_history)
        self.facts = read_input(spark, tables_dir, "stored_facts")
        self.daily = read_input(spark, tables_dir, "stored_daily")
        self.dim_city = load_cdm_dim_city(self.cities, spark.createDataFrame([], CDM_DIM_CITY)).checkpoint()


def _wave(spark: SparkSession, tables_dir: str, as_of: datetime, hour: int) -> DataFrame:
    r = _Replay(spark, tables_dir)
    return load_cdm_facts(r.history, r.cities, r.facts, as_of, hour)


def cdm_fact_wave_17(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts the 17:15 UTC run of 2024-03-02 adds (offsets +7..+12)."""
    return _wave(spark, tables_dir, RUN_17, 17)


def cdm_fact_wave_22(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts the 22:15 UTC run of 2024-03-02 adds (offsets +2..+6)."""
    return _wave(spark, tables_dir, RUN_22, 22)


def cdm_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rollups the two runs of 2024-03-02 add, in run order."""
    r = _Replay(spark, tables_dir)
    # Each run's appends are materialized before the next step reads them,
    # as they would be written to the mart.
    f17 = load_cdm_facts(r.history, r.cities, r.facts, RUN_17, 17).checkpoint()
    facts17 = r.facts.unionByName(f17)
    d17 = load_cdm_daily(facts17, r.dim_city, r.daily, RUN_17, 17).checkpoint()
    f22 = load_cdm_facts(r.history, r.cities, facts17, RUN_22, 22).checkpoint()
    facts22 = facts17.unionByName(f22)
    d22 = load_cdm_daily(facts22, r.dim_city, r.daily.unionByName(d17), RUN_22, 22)
    return d17.unionByName(d22)


def publish_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups of every later local day that had ended at the last logged publish run, in one pass.

    A day is over once it has ended at the westernmost offset that a wave serves.
    """
    r = _Replay(spark, tables_dir)
    runs = spark.read.parquet(f"{tables_dir}/publish_runs.parquet")
    newest = runs.agg(F.max(F.unix_timestamp("as_of"))).first()[0] or 0
    west = min(lo for lo, _ in DEFAULT_WAVES.values())
    today = (datetime(1970, 1, 1) + timedelta(seconds=newest, hours=west)).date()
    last = max(today - timedelta(days=1), RANGE_FIRST)
    _, daily = range_publish(r.history, r.cities, r.facts, r.daily, RANGE_FIRST, last)
    return daily


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys in the stored tables and in the landed runs.

    Columns: ``table``, ``key`` (the key columns as JSON) and ``rows``.
    """
    checks = [
        ("stored_cities", ["city_id"]),
        ("stored_conditions", ["condition_id"]),
        ("stored_observations", ["observation_id"]),
        ("stored_observations", ["city_id", "datetime_unix"]),
        ("stored_facts", ["observation_id"]),
        ("stored_daily", ["rollup_id"]),
        ("stored_daily", ["city_id", "date_local"]),
    ]
    parts = []
    for table, keys in checks:
        v = find_key_violations(read_input(spark, tables_dir, table), keys)
        parts.append(v.select(F.lit(table).alias("table"), F.to_json(F.struct(*keys)).alias("key"), "rows"))
    good, _ = validate_payloads(_staged(spark, tables_dir), on_invalid="quarantine")
    v = find_key_violations(good, ["run_id", "city_id"])
    parts.append(v.select(F.lit("payloads").alias("table"),
                          F.to_json(F.struct("run_id", "city_id")).alias("key"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose city or condition is missing after the load."""
    accepted = _accepted(spark, tables_dir)
    cities, conditions = _loaded_dims(spark, tables_dir, accepted)
    facts = read_input(spark, tables_dir, "stored_facts")
    return orphan_rows(facts, cities, conditions).select(
        "observation_id", "city_id", "condition_id", "missing"
    )


def publish_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published cities' local days whose history never reached the facts."""
    return audits.publish_gaps(
        read_input(spark, tables_dir, "stored_observations"),
        read_input(spark, tables_dir, "stored_cities"),
        read_input(spark, tables_dir, "stored_facts"),
        LAST_PUBLISHED_DAY,
    )


def late_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New observations that landed after their local day's publish run.

    Each observation takes the earliest landing of any accepted line that
    carries it, and the offset its first poll reported.
    """
    accepted = _accepted(spark, tables_dir)
    first = accepted.groupBy("city_id", "dt").agg(
        F.min(F.struct("poll_seq", "timezone")).alias("_first"),
        F.min("landed_at").alias("landed_at"),
    )
    stored = _near(read_input(spark, tables_dir, "stored_observations"), accepted).select(
        "city_id", F.col("datetime_unix").alias("dt")
    )
    fresh = new_rows(first, stored, ["city_id", "dt"]).select(
        "city_id", F.col("dt").alias("datetime_unix"), F.col("_first.timezone").alias("timezone"), "landed_at"
    )
    runs = spark.read.parquet(f"{tables_dir}/publish_runs.parquet")
    return audits.late_observations(fresh, runs)


def publish_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts each logged, succeeded run after the stored mart adds, given
    only the lines landed before it and the offsets known at that time."""
    from meteomart.plans.replay import replay_facts

    return replay_facts(
        read_input(spark, tables_dir, "stored_observations"),
        _accepted(spark, tables_dir),
        read_input(spark, tables_dir, "stored_cities"),
        read_input(spark, tables_dir, "stored_facts"),
        spark.read.parquet(f"{tables_dir}/publish_runs.parquet"),
        datetime.combine(LAST_PUBLISHED_DAY + timedelta(days=1), datetime.min.time()),
    )


def publish_replay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollups each logged, succeeded run after the stored mart adds."""
    from meteomart.plans.replay import replay_daily, replay_facts

    after = datetime.combine(LAST_PUBLISHED_DAY + timedelta(days=1), datetime.min.time())
    accepted = _accepted(spark, tables_dir)
    cities = read_input(spark, tables_dir, "stored_cities")
    facts = read_input(spark, tables_dir, "stored_facts")
    runs = spark.read.parquet(f"{tables_dir}/publish_runs.parquet")
    replayed = replay_facts(
        read_input(spark, tables_dir, "stored_observations"), accepted, cities, facts, runs, after
    ).checkpoint()
    daily = read_input(spark, tables_dir, "stored_daily")
    return replay_daily(replayed, facts, daily, cities, accepted, runs, after)


def city_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and offsets the accepted polls report that the stored city
    dimension does not hold, with the first poll reporting each."""
    return audits.city_changes(_accepted(spark, tables_dir), read_input(spark, tables_dir, "stored_cities"))


def unpublished_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities of the loaded dimension that no publish wave serves, with how
    much of the history after the ingest they hold.

    The history load is keyed by (city, dt), so its inputs are cut to
    those cities first and only their polls are collapsed and shuffled.
    """
    from meteomart.operators.joins import bounded_broadcast

    accepted = _accepted(spark, tables_dir)
    stored = read_input(spark, tables_dir, "stored_observations")
    cities = _loaded_dims(spark, tables_dir, accepted)[0].checkpoint()
    ids = bounded_broadcast(audits.unserved_cities(cities).select("city_id"))
    lines = accepted.join(ids, "city_id", "left_semi")
    held = stored.join(ids, "city_id", "left_semi")
    history = held.unionByName(load_dds_observations(lines, _near(held, accepted)))
    return audits.unpublished_cities(cities, history)


def stale_daily_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rollups that are stale, missing or without facts."""
    return audits.stale_daily_rollups(
        read_input(spark, tables_dir, "stored_facts"), read_input(spark, tables_dir, "stored_daily")
    )


def seeded_warehouse(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """A new warehouse under the checkpoint folder, holding the stored state."""
    wh = Warehouse(spark, scratch_root(spark, name))
    for stored, (table, _) in SEEDS.items():
        wh.replace(read_input(spark, tables_dir, stored), table)
    wh.init_tables()
    return wh


def warehouse_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landed line, publish both runs of 2024-03-02, and
    return the daily table as stored afterwards."""
    wh = seeded_warehouse(spark, tables_dir, "end-to-end")
    landed, conditions = read_landing(spark, tables_dir)
    ingest(spark, landed, wh.root, on_invalid="reject_run", report=False, conditions=conditions)
    publish(spark, wh.root, RUN_17, report=False)
    publish(spark, wh.root, RUN_22, report=False)
    return wh.read("cdm_daily").select(*CDM_DAILY.fieldNames())


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the landed table into the warehouse; returns the history."""
    from meteomart.streaming import ingest_stream as run_stream

    wh = seeded_warehouse(spark, tables_dir, "stream")
    table = landing(spark, tables_dir)
    source, glob = (table.path, None) if fs.is_dir(spark, table.path) else (tables_dir, table.file)
    run_stream(spark, source, wh.root, wh.root + "/_stream_checkpoint", glob=glob, conditions=table.conditions)
    return wh.read("dds_observations").select(*DDS_OBSERVATIONS.fieldNames())


def broken_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities and conditions that rows of the logged warehouse name but its dimensions lack.

    One row for each foreign key and missing value, with the number of rows that hold it.
    """
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    cities, conditions = read("logged_cities"), read("stored_conditions")
    condition_key = conditions.columns[0]
    checks = [
        ("history_city", read("logged_history"), "city_id", cities, "city_id"),
        ("history_condition", read("logged_history"), "condition_id", conditions, condition_key),
        ("facts_city", read("logged_facts"), "city_id", cities, "city_id"),
        ("facts_condition", read("logged_facts"), "condition_id", conditions, condition_key),
        ("daily_city", read("logged_daily"), "city_id", cities, "city_id"),
    ]
    found = [missing_references(child, key, parent, parent_key).select(F.lit(name).alias("relation"), "missing_id", "orphans") for name, child, key, parent, parent_key in checks]
    return reduce(DataFrame.unionByName, found)
