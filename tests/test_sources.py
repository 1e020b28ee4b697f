"""Landed JSON Lines, the warehouse tables and their versions."""

from __future__ import annotations

import glob
import json
import os
import tempfile
from datetime import datetime, timedelta

from meteomart.plans.landing import ingest_folder
from meteomart.plans.pipeline import ingest
from meteomart.schemas import DDS_OBSERVATIONS, LANDED, TABLES
from meteomart.sources import tables
from meteomart.sources.payloads import read_payloads
from meteomart.sources.tables import Warehouse
from meteomart.streaming import ingest_stream
from tests.helpers import body, hand_polls, landed


def _write_jsonl(folder, polls, per_file=2):
    os.makedirs(folder, exist_ok=True)
    for n in range(0, len(polls), per_file):
        with open(os.path.join(folder, f"poll{n:04d}.jsonl"), "w") as fh:
            for seq, b in polls[n:n + per_file]:
                fh.write(json.dumps(dict(b, poll_seq=seq)) + "\n")


def rows(wh, name):
    return sorted(tuple(r) for r in wh.read(name).collect())


def test_json_lines_ingest_equals_landed_table(spark, tmp_root):
    polls = list(enumerate(hand_polls(), start=1))
    folder = tempfile.mkdtemp(prefix="meteomart-test-jsonl-")
    _write_jsonl(folder, polls)
    lines = read_payloads(spark, folder)
    assert sorted(r.poll_seq for r in lines.collect()) == [1, 2, 3, 4, 5]
    ingest(spark, lines, tmp_root)
    other = tempfile.mkdtemp(prefix="meteomart-test-")
    ingest(spark, landed(spark, [(s, s, b, 200) for s, b in polls]), other)
    a, b = Warehouse(spark, tmp_root), Warehouse(spark, other)
    for name in ("dds_cities", "dds_conditions", "dds_observations"):
        assert rows(a, name) == rows(b, name)


def test_json_lines_stream_equals_batch(spark, tmp_root):
    polls = list(enumerate(hand_polls() + [body(id=2, dt=1705255200)], start=1))
    folder = tempfile.mkdtemp(prefix="meteomart-test-jsonl-")
    _write_jsonl(folder, polls)
    ingest_stream(spark, folder, tmp_root, tmp_root + "/_ckpt", fmt="jsonl", max_files=1)
    other = tempfile.mkdtemp(prefix="meteomart-test-")
    ingest(spark, read_payloads(spark, folder), other)
    a, b = Warehouse(spark, tmp_root), Warehouse(spark, other)
    for name in ("dds_cities", "dds_conditions", "dds_observations"):
        assert rows(a, name) == rows(b, name)


def test_init_tables_creates_empty_typed_tables(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.init_tables()
    for name, (schema, _, part) in TABLES.items():
        df = wh.read(name)
        assert df.count() == 0
        for f in schema.fields:
            assert df.schema[f.name].dataType == f.dataType
    # A second call leaves existing tables alone.
    wh.init_tables()
    assert wh.versions("dds_cities") == ["v000001"]


def test_dimension_versions_are_read_newest_committed(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.replace(spark.createDataFrame([(1, "a", "XX", None, None, 0)], TABLES["dds_cities"][0]), "dds_cities")
    wh.replace(spark.createDataFrame([(2, "b", "XX", None, None, 0)], TABLES["dds_cities"][0]), "dds_cities")
    # A version folder without its commit marker is ignored.
    os.makedirs(os.path.join(tmp_root, "dds_cities", "v000009"))
    assert [r.city_id for r in wh.read("dds_cities").collect()] == [2]
    assert wh.versions("dds_cities") == ["v000001", "v000002"]


def _split_runs():
    """Made-up runs of three cities; one has an invalid line, one fetches a city twice, and most land in pieces."""
    start = datetime(2024, 1, 15)
    lines = []
    for run in range(6):
        for k in range(3):
            own = body(id=k + 1, dt=1705251600 + 3600 * (run // 2), main__temp=run + k)
            if run == 2 and k == 2:
                own = body(conditions=[])
            if run == 3 and k == 2:
                own = body(id=1, dt=1705251600)
            fetched = start + timedelta(hours=run, seconds=20 * k)
            # The last line of each run lands after the next run's first lines.
            lines.append((run * 3 + k, run, fetched, fetched + timedelta(minutes=90 if k == 2 else 1), None, None, 200, json.dumps(own)))
    return lines


HISTORY = ("dds_cities", "dds_conditions", "dds_observations")


def test_runs_split_over_files_are_judged_whole(spark, tmp_root):
    lines = _split_runs()
    whole = tempfile.mkdtemp(prefix="meteomart-test-")
    ingest(spark, spark.createDataFrame(lines, LANDED), whole)
    want = {name: rows(Warehouse(spark, whole), name) for name in HISTORY}
    assert len(want["dds_observations"]) == 6
    by_landing = sorted(lines, key=lambda r: r[3])
    for size in (1, 4, 7):
        folder, root = tempfile.mkdtemp(prefix="meteomart-test-landing-"), f"{tmp_root}/{size}"
        parts = [by_landing[k : k + size] for k in range(0, len(lines), size)]
        for n, part in enumerate(parts):
            spark.createDataFrame(part, LANDED).coalesce(1).write.parquet(f"{folder}/{n:03d}")
            if n in (len(parts) // 2, len(parts) - 1):
                last = n == len(parts) - 1
                ingest_stream(spark, folder + "/*", root, root + "/_ckpt", max_files=4, wait=timedelta(hours=2), finish=last)
                assert (Warehouse(spark, root).read("stg_waiting").count() == 0) == last
        assert {name: rows(Warehouse(spark, root), name) for name in want} == want


def test_batch_loads_of_a_growing_folder_read_each_file_once(spark, tmp_root):
    lines = _split_runs()
    whole, folder = tempfile.mkdtemp(prefix="meteomart-test-"), tempfile.mkdtemp(prefix="meteomart-test-landing-")
    ingest(spark, spark.createDataFrame(lines, LANDED), whole)
    by_landing = sorted(lines, key=lambda r: r[3])
    load = lambda finish: ingest_folder(spark, folder, tmp_root, glob="*.parquet", wait=timedelta(hours=2), finish=finish)
    for n, part in enumerate([by_landing[:10], by_landing[10:]]):
        spark.createDataFrame(part, LANDED).coalesce(1).write.parquet(f"{folder}/{n}")
        assert load(finish=n == 1) == 1
    assert load(finish=True) == 0
    assert {name: rows(Warehouse(spark, tmp_root), name) for name in HISTORY} == {name: rows(Warehouse(spark, whole), name) for name in HISTORY}


def test_a_file_read_again_after_a_failure_adds_nothing_twice(spark, tmp_root):
    folder = tempfile.mkdtemp(prefix="meteomart-test-jsonl-")
    _write_jsonl(folder, list(enumerate(hand_polls(), start=1)))
    files = ingest_folder(spark, folder, tmp_root, fmt="jsonl")
    wh = Warehouse(spark, tmp_root)
    want = {name: rows(wh, name) for name in ("dds_cities", "dds_conditions", "dds_observations")}
    assert files > 0 and len(want["dds_observations"]) > 0
    wh.reset(["stg_files"])
    assert ingest_folder(spark, folder, tmp_root, fmt="jsonl") == files
    assert {name: rows(wh, name) for name in want} == want


def test_a_reset_history_is_read_as_empty_and_refilled(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    row = {f.name: None for f in DDS_OBSERVATIONS.fields}
    day = lambda n: spark.createDataFrame([tuple((row | {"observation_id": k, "datetime_unix": 86400 * n + k}).values()) for k in range(50)], DDS_OBSERVATIONS)
    for n in range(3):
        wh.append(day(n).repartition(20), "dds_observations")
    opened = wh.read("dds_observations")
    wh.reset(["dds_observations"])
    assert wh.read("dds_observations").count() == 0 and opened.count() == 150
    wh.append(day(1), "dds_observations")
    wh.append(day(1), "dds_observations")
    assert wh.read("dds_observations").where("utc_date = date'1970-01-02'").count() == 100

    path = wh.compact("dds_observations")
    assert wh.read("dds_observations").count() == 100
    assert len(glob.glob(f"{path}/utc_date=1970-01-02/*.parquet")) == 1


def test_many_loads_leave_few_versions(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    row = lambda n: spark.createDataFrame([(n, "a", "XX", None, None, 0)], TABLES["dds_cities"][0])
    opened = None
    for n in range(12):
        wh.replace(row(n), "dds_cities")
        if opened is not None:
            assert [r.city_id for r in opened.collect()] == [n - 1]
        opened = wh.read("dds_cities")
        assert wh.clean() == [] and len(wh.versions("dds_cities")) <= 3
    # Versions of another process are named, not removed.
    tables._written.clear()
    assert wh.clean(keep=0) == [f"{tmp_root}/dds_cities/{v}" for v in wh.versions("dds_cities")[:-1]]
    assert len(wh.versions("dds_cities")) == 3
