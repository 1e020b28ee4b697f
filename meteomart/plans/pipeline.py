"""Ingest and publish jobs over a Parquet warehouse, and the range publish.

``ingest`` stages a batch of landed payloads and loads the history layer;
``publish`` loads the star schema for one publish run; ``publish_range``
gives, in one pass, what both waves would publish on every day of a range.
Writes go dimensions first, then histories; each step is idempotent, so a
job that failed part way is rerun as is.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.functions import epoch_to_local, local_date, offset_hours
from meteomart.operators.checks import key_violations, orphans
from meteomart.operators.incremental import accept_runs, new_rows, problem_runs
from meteomart.operators.joins import with_city
from meteomart.operators.payloads import default_optionals, stage
from meteomart.operators.rollup import daily_rollup
from meteomart.plans.loads import (
    fact_rows,
    load_cdm_dim_city,
    load_cdm_dim_condition,
    load_cdm_facts,
    load_cdm_daily,
    load_dds_cities,
    load_dds_observations,
    load_dds_conditions,
)
from meteomart.schemas import CDM_DAILY, CONDITIONS, DEFAULT_WAVES
from meteomart.sources.payloads import spread
from meteomart.sources.tables import Warehouse


def _require_empty(df: DataFrame, what: str) -> None:
    if df.limit(1).count():
        raise ValueError(f"{what}: {df.limit(5).collect()}")


def ingest(
    spark: SparkSession,
    payloads: DataFrame,
    root: str,
    on_invalid: str = "reject_run",
    report: bool = True,
    conditions: str = CONDITIONS,
) -> dict[str, int]:
    """Stages ``payloads`` and loads cities, conditions and observations.

    ``conditions`` is the key under which responses list sky conditions.
    With ``report``, returns row counts of what was written; counting the
    new observations costs one more pass, so it can be skipped.
    """
    wh = Warehouse(spark, root)
    wh.init_tables()
    # Redelivered copies repeat a line's poll_seq and body; the collapses
    # of the loads absorb them, so the raw bodies are not shuffled for it.
    return load_staged(wh, stage(spread(payloads), conditions=conditions), on_invalid, report)


def load_staged(wh: Warehouse, staged: DataFrame, on_invalid: str = "reject_run", report: bool = True) -> dict[str, int]:
    """Loads a batch of staged lines, which must hold every collector run whole.

    The batch is written once (it is read by three loads and by the checks)
    and read back, which also cuts the lineage of the parse. Versions that
    this process replaced are removed once newer ones follow.
    """
    wh.replace(staged, "stg_polls")
    stg = wh.read("stg_polls")
    # The run checks aggregate the whole batch; their small result is
    # written once and reused by the three loads.
    wh.replace(problem_runs(stg), "stg_rejected_runs")
    accepted = default_optionals(accept_runs(stg, on_invalid, problems=wh.read("stg_rejected_runs")))
    cities = load_dds_cities(accepted, wh.read("dds_cities"))
    conditions = load_dds_conditions(accepted, wh.read("dds_conditions"))
    valid = stg.where(F.col("reason").isNull())
    bounds = valid.agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    history = wh.read("dds_observations")
    if bounds["lo"] is not None:
        lo = datetime(1970, 1, 1) + timedelta(seconds=int(bounds["lo"]))
        hi = datetime(1970, 1, 1) + timedelta(seconds=int(bounds["hi"]))
        history = history.where(F.col("utc_date").between(F.lit(lo.date()), F.lit(hi.date())))
    observations = load_dds_observations(accepted, history)

    wh.replace(cities, "dds_cities")
    wh.replace(conditions, "dds_conditions")
    new_cities = wh.read("dds_cities")
    _require_empty(key_violations(new_cities, "city_id"), "dds_cities key")
    _require_empty(key_violations(wh.read("dds_conditions"), "condition_id"),
                   "dds_conditions key")
    n_obs = observations.count() if report else None
    wh.append(observations, "dds_observations")
    wh.clean()
    if not report:
        return {}
    return {"accepted": accepted.count(), "observations": n_obs, "cities": new_cities.count()}


def publish(
    spark: SparkSession,
    root: str,
    as_of: datetime,
    run_hour: int | None = None,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
    report: bool = True,
) -> dict[str, int]:
    """One publish run: both mart dimensions, then facts, then rollups.

    The rollup reads the stored facts, not only the new ones, so a rerun
    after a failure between the two writes still adds the missing rollups.
    With ``report``, returns the number of facts and rollups added.
    """
    wh = Warehouse(spark, root)
    wh.init_tables()
    wh.replace(load_cdm_dim_city(wh.read("dds_cities"), wh.read("cdm_dim_city")), "cdm_dim_city")
    wh.replace(
        load_cdm_dim_condition(
            wh.read("dds_conditions"), wh.read("cdm_dim_condition")
        ),
        "cdm_dim_condition",
    )
    facts = load_cdm_facts(
        wh.read("dds_observations"), wh.read("dds_cities"), wh.read("cdm_facts"), as_of, run_hour, waves
    )
    n_facts = facts.count() if report else None
    wh.append(facts, "cdm_facts")
    daily = load_cdm_daily(
        wh.read("cdm_facts"), wh.read("cdm_dim_city"), wh.read("cdm_daily"),
        as_of, run_hour, waves,
    )
    n_daily = daily.count() if report else None
    wh.append(daily, "cdm_daily")
    wh.clean()
    return {"facts": n_facts, "daily": n_daily} if report else {}


def publish_range(
    history: DataFrame,
    cities: DataFrame,
    facts: DataFrame,
    daily: DataFrame,
    first_day: date,
    last_day: date,
    waves: Mapping[int, tuple[int, int]] = DEFAULT_WAVES,
) -> tuple[DataFrame, DataFrame]:
    """Facts and rollups for local days ``first_day..last_day``, in one pass.

    Equals running every wave on every day of the range once all history
    is in, so it also fills days a missed run left empty and includes rows
    that landed late. Returns ``(new_facts, new_daily)``.
    """
    lo_h = min(lo for lo, _ in waves.values())
    hi_h = max(hi for _, hi in waves.values())
    start = first_day - timedelta(days=1)
    end = last_day + timedelta(days=1)
    seconds = [(d - date(1970, 1, 1)).days * 86400 for d in (start, end + timedelta(days=1))]
    scoped = history.where((F.col("datetime_unix") >= seconds[0]) & (F.col("datetime_unix") < seconds[1]))
    if "utc_date" in history.columns:
        scoped = scoped.where(F.col("utc_date").between(F.lit(start), F.lit(end)))
    j = with_city(scoped, cities, ["timezone"])
    h = offset_hours("timezone")
    served = F.lit(False)
    for lo, hi in waves.values():
        served = served | h.between(lo, hi)
    day = local_date(epoch_to_local("datetime_unix", "timezone"))
    picked = j.where(served & day.between(F.lit(first_day), F.lit(last_day)))
    if hi_h - lo_h > 48:
        raise ValueError("waves span more than two days of offsets")
    published = facts.where(
        local_date("datetime_local").between(F.lit(start - timedelta(days=1)), F.lit(end + timedelta(days=1)))
    )
    new_facts = fact_rows(new_rows(picked, published, "observation_id"))

    dim_hours = cities.select("city_id", offset_hours("timezone").alias("utc_offset"))
    in_range = facts.where(local_date("datetime_local").between(F.lit(first_day), F.lit(last_day)))
    all_facts = in_range.select(*new_facts.columns).unionByName(new_facts)
    served_dim = F.lit(False)
    for lo, hi in waves.values():
        served_dim = served_dim | F.col("utc_offset").between(lo, hi)
    jf = with_city(all_facts, dim_hours, ["utc_offset"]).where(served_dim)
    jf = jf.withColumn("date_local", local_date("datetime_local"))
    rolled = daily.where(F.col("date_local").between(F.lit(first_day), F.lit(last_day)))
    todo = new_rows(jf, rolled, ["city_id", "date_local"])
    new_daily = daily_rollup(todo.drop("date_local", "utc_offset")).select(*CDM_DAILY.fieldNames())
    return new_facts, new_daily


def orphan_rows(facts: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Facts whose city or condition is missing from its dimension."""
    by_city = orphans(facts, cities, "city_id").withColumn("missing", F.lit("city"))
    by_cond = orphans(facts, conditions, "condition_id").withColumn("missing", F.lit("condition"))
    return by_city.unionByName(by_cond)
