"""Every job plans without Python evaluation or all-pairs joins, and reads
only the columns it needs."""

from __future__ import annotations

import re

import pytest

from meteomart.plans import queries

JOBS = [
    "publish_gaps", "stale_daily_rollups", "late_observations", "stage_payloads", "invalid_payloads",
    "rejected_runs", "dds_cities", "dds_conditions", "dds_observations", "cdm_dim_city",
    "cdm_dim_condition", "cdm_fact_wave_17", "cdm_fact_wave_22", "cdm_daily", "publish_range",
    "key_violations", "orphan_facts", "publish_replay",
    "publish_replay_daily", "city_changes",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_python_or_all_pairs_join(spark, data_dir, job):
    df = getattr(queries, job)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan, name


def test_history_audit_reads_three_columns(spark, data_dir):
    df = queries.publish_gaps(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReadSchema: struct<\w+:bigint,city_id:bigint,datetime_unix:bigint>", plan)
    assert "LessThan(datetime_unix," in plan
