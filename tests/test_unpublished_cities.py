"""Cities no publish wave serves, against a plain-Python reading."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from meteomart.plans import audits, queries
from meteomart.schemas import DEFAULT_WAVES


def whole_hours(tz):
    # Truncation toward zero: +5:30 is 5, -3:30 is -3.
    return None if tz is None else int(tz / 3600)


def served(tz):
    h = whole_hours(tz)
    return h is not None and any(lo <= h <= hi for lo, hi in DEFAULT_WAVES.values())


def brute(cities, history):
    counts = defaultdict(list)
    for city_id, ts in history:
        counts[city_id].append(ts)
    out = set()
    for city_id, name, tz in cities:
        if served(tz):
            continue
        seen = counts.get(city_id, [])
        # Every row counts; the first and last times skip missing ones.
        times = [ts for ts in seen if ts is not None]
        out.add((city_id, name, tz, whole_hours(tz), len(seen),
                 min(times) if times else None, max(times) if times else None))
    return out


def test_audit_on_built_rows(spark):
    cities = [
        (1, "east", 7 * 3600),        # served by the 17 wave
        (2, "west", -5 * 3600),       # no wave
        (3, "half", -3 * 3600 - 1800),  # -3:30 truncates to -3: no wave
        (4, "india", 5 * 3600 + 1800),  # +5:30 truncates to 5: the 22 wave
        (5, "far", 13 * 3600),        # beyond the 17 wave
        (6, "blank", None),           # no offset: never published
        (7, "utc", 0),                # no wave, one row without a time
        (8, "edge", 12 * 3600),       # last hour of the 17 wave
        (9, "edge2", 2 * 3600 - 1),   # 1:59:59 truncates to 1: no wave
    ]
    t = [datetime(2024, 3, 1, h) for h in range(6)]
    history = [
        (2, t[0]), (2, t[3]), (2, t[3]),  # repeated rows count as rows
        (3, t[1]), (3, None), (5, t[2]), (5, t[5]), (6, t[4]),
        (7, None),                        # counted, but has no time
        (1, t[0]), (4, t[1]), (8, t[2]),
        (99, t[0]),                       # a city the dimension lacks
    ]
    cdf = spark.createDataFrame(cities, "city_id long, city_name string, timezone int")
    hdf = spark.createDataFrame(history, "city_id long, datetime_utc timestamp_ntz")
    got = {tuple(r) for r in audits.unpublished_cities(cdf, hdf).collect()}
    assert got == brute(cities, history)
    assert {r[0] for r in got} == {2, 3, 5, 6, 7, 9}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_loaded_state(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    cities = [(r.city_id, r.city_name, r.timezone) for r in queries.dds_cities(spark, folder).collect()]
    stored = queries.read_input(spark, folder, "stored_observations").select("city_id", "datetime_utc")
    new = queries.dds_observations(spark, folder).select("city_id", "datetime_utc")
    history = [tuple(r) for r in stored.unionByName(new).collect()]
    got = {tuple(r) for r in queries.unpublished_cities(spark, folder).collect()}
    assert got == brute(cities, history)
