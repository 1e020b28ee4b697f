"""Ingest and publish on a Parquet warehouse: reruns, recovery, streaming
and the range publish."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest

from meteomart.operators.incremental import dedupe_landed
from meteomart.plans.loads import load_cdm_facts
from meteomart.plans.pipeline import ingest, publish, publish_range
from meteomart.plans.inputs import SEEDS, read_input, read_landing
from meteomart.schemas import CDM_DAILY, CDM_FACT
from meteomart.sources.tables import Warehouse
from meteomart.streaming import ingest_stream
from tests.helpers import body, hand_polls, landed

AS_OF = datetime(2024, 1, 15, 17, 15)


def table(wh, name, cols=None):
    df = wh.read(name)
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def snapshot(wh):
    return {
        name: table(wh, name)
        for name in ["dds_cities", "dds_conditions", "dds_observations", "cdm_dim_city",
                     "cdm_facts", "cdm_daily"]
    }


def test_ingest_and_publish_hand_case(spark, tmp_root):
    polls = landed(spark, [(i + 1, i + 1, b, 200) for i, b in enumerate(hand_polls())])
    wh = Warehouse(spark, tmp_root)
    out = ingest(spark, polls, tmp_root)
    assert out["observations"] == 4
    res = publish(spark, tmp_root, AS_OF)
    assert res == {"facts": 2, "daily": 1}
    first = snapshot(wh)
    # A rerun of both jobs changes nothing.
    ingest(spark, polls, tmp_root)
    assert publish(spark, tmp_root, AS_OF) == {"facts": 0, "daily": 0}
    assert snapshot(wh) == first


def test_recovery_after_a_crash_between_writes(spark, tmp_root):
    polls = landed(spark, [(i + 1, i + 1, b, 200) for i, b in enumerate(hand_polls())])
    ingest(spark, polls, tmp_root)
    wh = Warehouse(spark, tmp_root)
    # Simulate a publish that stopped after writing facts, before rollups.
    facts = load_cdm_facts(wh.read("dds_observations"), wh.read("dds_cities"), wh.read("cdm_facts"), AS_OF)
    wh.append(facts, "cdm_facts")
    publish(spark, tmp_root, AS_OF)
    crashed = snapshot(wh)
    clean_root = tempfile.mkdtemp(prefix="meteomart-test-")
    ingest(spark, polls, clean_root)
    publish(spark, clean_root, AS_OF)
    assert crashed == snapshot(Warehouse(spark, clean_root))


def test_many_polls_in_one_batch_equal_sequential_batches(spark, tmp_root):
    bodies = hand_polls() + [body(id=2, name="Other", dt=1705255200), body(id=2, name="Other2", dt=1705258800)]
    rows = [(i + 1, i + 1, b, 200) for i, b in enumerate(bodies)]
    one = tempfile.mkdtemp(prefix="meteomart-test-")
    ingest(spark, landed(spark, rows), one)
    for r in rows:
        ingest(spark, landed(spark, [r]), tmp_root)
    a, b = Warehouse(spark, one), Warehouse(spark, tmp_root)
    for name in ["dds_cities", "dds_conditions", "dds_observations"]:
        assert table(a, name) == table(b, name)


def test_redelivered_lines_collapse(spark):
    rows = [(1, 1, body(), 200), (1, 1, body(), 200), (2, 2, body(dt=1705255200), 200)]
    assert dedupe_landed(landed(spark, rows)).count() == 2


def test_streaming_equals_batch(spark, tmp_root):
    bodies = hand_polls() + [body(id=2, dt=1705255200), body(id=3, conditions=[])]
    rows = [(i + 1, i + 1, b, 200) for i, b in enumerate(bodies)]
    source = tempfile.mkdtemp(prefix="meteomart-test-landing-")
    # Land the polls as three files, each a contiguous poll_seq range.
    for n, part in enumerate([rows[:2], rows[2:5], rows[5:]]):
        landed(spark, part).coalesce(1).write.parquet(os.path.join(source, f"part{n}"))
    streamed = tempfile.mkdtemp(prefix="meteomart-test-")
    ingest_stream(spark, source + "/*", streamed, streamed + "/_ckpt", max_files=1)
    ingest(spark, landed(spark, rows), tmp_root)
    a, b = Warehouse(spark, streamed), Warehouse(spark, tmp_root)
    for name in ["dds_cities", "dds_conditions", "dds_observations"]:
        assert table(a, name) == table(b, name)


def test_range_publish_equals_day_by_day_runs(spark, data_dir, tmp_root):
    tables = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, tmp_root)
    for stored, (name, _) in SEEDS.items():
        wh.replace(read_input(spark, tables, stored), name)
    payloads, conditions = read_landing(spark, tables)
    ingest(spark, payloads, tmp_root, conditions=conditions)
    first, last = date(2024, 3, 2), date(2024, 3, 6)
    hist, cities = wh.read("dds_observations"), wh.read("dds_cities")
    facts0, daily0 = wh.read("cdm_facts"), wh.read("cdm_daily")
    range_facts, range_daily = publish_range(hist, cities, facts0, daily0, first, last)
    want_facts = sorted(tuple(r) for r in range_facts.collect())
    want_daily = sorted(tuple(r) for r in range_daily.collect())
    day = first
    while day <= last:
        for hour in (17, 22):
            publish(spark, tmp_root, datetime.combine(day, datetime.min.time()) + timedelta(hours=hour, minutes=15))
        day += timedelta(days=1)
    new_facts = wh.read("cdm_facts").select(*CDM_FACT.fieldNames()).exceptAll(facts0.select(*CDM_FACT.fieldNames()))
    new_daily = wh.read("cdm_daily").select(*CDM_DAILY.fieldNames()).exceptAll(
        daily0.select(*CDM_DAILY.fieldNames()))
    assert sorted(tuple(r) for r in new_facts.collect()) == want_facts
    assert sorted(tuple(r) for r in new_daily.collect()) == want_daily
    assert len(want_daily) > 0


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_zone(spark, zone):
    polls = landed(spark, [(i + 1, i + 1, b, 200) for i, b in enumerate(hand_polls())])

    def run(root):
        ingest(spark, polls, root)
        publish(spark, root, AS_OF)
        return snapshot(Warehouse(spark, root))

    utc = run(tempfile.mkdtemp(prefix="meteomart-test-"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = run(tempfile.mkdtemp(prefix="meteomart-test-"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_history_scans_are_pruned_to_the_run_days(spark, tmp_root):
    polls = landed(spark, [(i + 1, i + 1, b, 200) for i, b in enumerate(hand_polls())])
    ingest(spark, polls, tmp_root)
    wh = Warehouse(spark, tmp_root)
    facts = load_cdm_facts(wh.read("dds_observations"), wh.read("dds_cities"), wh.read("cdm_facts"), AS_OF)
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(utc_date" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_skipped_run_leaves_a_gap_until_the_range_fills_it(spark, tmp_root):
    # City 1 at +7 observes on local days 2024-01-15 and 2024-01-16.
    bodies = [body(dt=1705251600), body(dt=1705338000 + 3600)]
    ingest(spark, landed(spark, [(i + 1, i + 1, b, 200) for i, b in enumerate(bodies)]), tmp_root)
    wh = Warehouse(spark, tmp_root)
    publish(spark, tmp_root, datetime(2024, 1, 16, 17, 15))  # the run of 01-15 was missed
    days = {r.date_local for r in wh.read("cdm_daily").collect()}
    assert days == {date(2024, 1, 16)}
    facts, daily = publish_range(
        wh.read("dds_observations"), wh.read("dds_cities"), wh.read("cdm_facts"),
        wh.read("cdm_daily"), date(2024, 1, 15), date(2024, 1, 16),
    )
    assert [r.date_local for r in daily.collect()] == [date(2024, 1, 15)]
    assert facts.count() == 1


def test_failed_ingest_leaves_history_unchanged(spark, tmp_root):
    ingest(spark, landed(spark, [(1, 1, body(), 200)]), tmp_root)
    wh = Warehouse(spark, tmp_root)
    before = snapshot(wh)
    twice = landed(spark, [(2, 5, body(dt=1705255200), 200), (3, 5, body(dt=1705258800), 200)])
    with pytest.raises(ValueError):
        ingest(spark, twice, tmp_root, on_invalid="fail")
    assert snapshot(wh) == before
    problems = wh.read("stg_rejected_runs").collect()
    assert [(r.run_id, r.problem) for r in problems] == [(5, "repeated_city")]
