"""The audits against their DuckDB statements, on generated and odd tables."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from meteomart.plans import audits, queries
from meteomart.plans.sql import oracle_statements
from meteomart.schemas import CDM_DAILY, CDM_FACT

SQL = oracle_statements()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{folder}/{f}'")
    return con


def norm(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["publish_gaps", "stale_daily_rollups"])
def test_audit_matches_its_sql(spark, data_dir, scale, job):
    folder = f"{data_dir}/{scale}"
    got = getattr(queries, job)(spark, folder).collect()
    want = duck(folder).execute(SQL[job]).fetchall()
    assert norm(got) == norm(want)


def _facts(spark, rows):
    base = [(wid, city, 500, ts) + (None,) * 15 + (ts, ts) for wid, city, ts in rows]
    return spark.createDataFrame(base, CDM_FACT)


def test_stale_missing_and_orphan_days(spark):
    t = datetime(2024, 3, 1, 10, 0)
    facts = _facts(spark, [(1, 1, t), (2, 2, t), (3, 3, t), (4, None, t)])
    facts = facts.withColumn("temperature", facts["observation_id"].cast("decimal(10,4)"))
    good = (10, 1, date(2024, 3, 1), Decimal("1.0000")) + (None,) * 14 + (t, t)
    stale = (11, 2, date(2024, 3, 1), Decimal("9.0000")) + (None,) * 14 + (t, t)
    orphan = (12, 5, date(2024, 3, 1), None) + (None,) * 14 + (t, t)
    null_city = (13, None, date(2024, 3, 1), Decimal("4.0000")) + (None,) * 14 + (t, t)
    daily = spark.createDataFrame([good, stale, orphan, null_city], CDM_DAILY)
    got = {(r.city_id, r.status, r.facts) for r in audits.stale_daily_rollups(facts, daily).collect()}
    assert got == {(2, "stale", 1), (3, "missing", 1), (5, "orphan", 0)}


def test_gaps_separate_missed_days_from_late_rows(spark):
    hist = spark.createDataFrame(
        [(1, 1, 1709280000), (2, 1, 1709283600), (3, 1, 1709366400), (4, 2, 1709280000), (5, 9, 1709280000)],
        "observation_id long, city_id long, datetime_unix long",
    )
    cities = spark.createDataFrame([(1, 7200), (2, 3600), (9, 7200)], "city_id long, timezone int")
    facts = spark.createDataFrame([(1,), (5,)], "observation_id long")
    got = {(r.city_id, r.date_local, r.observations, r.missing, r.whole_day)
           for r in audits.publish_gaps(hist, cities, facts, date(2024, 3, 1)).collect()}
    # City 1 on 03-01: one of two rows late; 03-02 is after the last day;
    # city 2 is at +1 and never published.
    assert got == {(1, date(2024, 3, 1), 2, 1, False)}


def test_late_observations_statuses(spark):
    from datetime import timezone

    utc = timezone.utc
    # City at +7 observes at 12:00 local on 2024-03-02 (05:00 UTC); the
    # 17:15 run of 03-02 publishes that day and is rerun at 17:55.
    runs = spark.createDataFrame(
        [(1, datetime(2024, 3, 2, 17, 15, tzinfo=utc), 17, "succeeded"),
         (2, datetime(2024, 3, 2, 17, 55, tzinfo=utc), 17, "succeeded"),
         (3, datetime(2024, 3, 3, 17, 15, tzinfo=utc), 17, "failed"),
         (4, datetime(2024, 3, 4, 22, 15, tzinfo=utc), 22, "succeeded")],
        "run_id long, as_of timestamp, run_hour int, status string",
    )
    dt = 1709355600  # 2024-03-02 05:00 UTC
    obs = spark.createDataFrame(
        [(1, dt, 25200, datetime(2024, 3, 2, 16, 0, tzinfo=utc)),      # in time
         (2, dt, 25200, datetime(2024, 3, 2, 17, 30, tzinfo=utc)),     # before the rerun
         (3, dt, 25200, datetime(2024, 3, 2, 18, 0, tzinfo=utc)),      # after both
         (4, dt + 86400, 25200, datetime(2024, 3, 3, 1, 0, tzinfo=utc)),  # its run failed
         (5, dt, 3600, datetime(2024, 3, 9, 0, 0, tzinfo=utc))],       # +1 is never published
        "city_id long, datetime_unix long, timezone int, landed_at timestamp",
    )
    got = {(r.city_id, r.status) for r in audits.late_observations(obs, runs).collect()}
    assert got == {(2, "rerun"), (3, "missed"), (4, "no_run")}
