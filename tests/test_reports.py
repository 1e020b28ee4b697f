"""Reports over the logged warehouse against their SQL, and approximate ones against exact places."""

import os
from collections import defaultdict

import duckdb
import pytest

from meteomart.plans import outlook, reports, series
from meteomart.plans.sql import oracle_statements
from meteomart.streaming import storms

JOBS = [
    series.hourly_series, series.condition_transitions, series.suspect_observations,
    reports.wind_rose, reports.country_extremes, reports.temperature_spells, reports.load_delays,
    outlook.similar_cities, outlook.temperature_map, storms.storm_warnings,
]


def plain(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_report_matches_its_sql(spark, data_dir, job, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.startswith(("logged_", "stored_")):
            con.execute(f"create view {name[:-8]} as select * from '{folder}/{name}'")
    got, want = job(spark, folder), con.execute(oracle_statements()[job.__name__])
    assert got.columns == [c[0] for c in want.description]
    assert plain(got.collect()) == plain(want.fetchall()) != []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_usual_hours_are_near_their_percentiles(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    hours = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/logged_facts.parquet").collect():
        if None not in (r.city_id, r.datetime_local, r.temperature):
            hours[r.city_id, r.datetime_local.hour].append(r.temperature)
    got = {(r.city_id, r.hour): r for r in reports.typical_day(spark, folder).collect()}
    assert got.keys() == hours.keys()
    for key, r in got.items():
        values, n = sorted(hours[key]), len(hours[key])
        assert r.facts == n
        for value, part in ((r.low, 0.1), (r.middle, 0.5), (r.high, 0.9)):
            assert min(abs(k + 1 - part * n) for k, v in enumerate(values) if v == value) <= 1 + n / 100
