"""The rebuilt mart and the audit of the publish log, against plain step-by-step Python."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from meteomart.plans.log_audit import FACT_COLUMNS, replay_vs_stored
from meteomart.plans.inputs import SEEDS, read_input
from meteomart.plans.mart_reset import RESET_AT, publish_after_reset
from meteomart.plans.pipeline import publish
from meteomart.plans.rebuild import FACTS, LAST_PUBLISHED_DAY, ROLLUPS, SUN, mart_rebuild, rebuild_mart, rollup_changes
from meteomart.schemas import DAILY_MEASURES, MEASURES
from meteomart.sources.tables import Warehouse

EPOCH = datetime(1970, 1, 1)


def rows(spark, data_dir, scale, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet").collect()]


def local(seconds, offset):
    return None if seconds is None or offset is None else EPOCH + timedelta(seconds=seconds + offset)


def hours(offset):
    return None if offset is None else int(offset / 3600)


def mean(values):
    """Rounded half away from zero to 4 places, in units of 0.0001."""
    units = [int(v * 10000) for v in values if v is not None]
    if not units:
        return None
    half_up = (2 * abs(sum(units)) + len(units)) // (2 * len(units))
    return -half_up if sum(units) < 0 else half_up


def rolled(facts):
    earliest = [min((f[c] for f in facts if f[c] is not None), default=None) for c in SUN]
    return (*[mean([f[m] for f in facts]) for m in MEASURES], *earliest)


def stored_rollup(row):
    return (*[None if row[m] is None else int(row[m] * 10000) for m in DAILY_MEASURES], *[row[c] for c in SUN])


@pytest.mark.parametrize("scale, changes", [("sf0.001", {"added", "revised", "same"}), ("odd", {"added", "revised"})])
def test_mart_rebuild(spark, data_dir, scale, changes):
    offsets = {c["city_id"]: c["timezone"] for c in rows(spark, data_dir, scale, "stored_cities")}
    ranges = [(w["min_offset_hours"], w["max_offset_hours"]) for w in rows(spark, data_dir, scale, "publish_waves")]
    days = defaultdict(list)
    for r in rows(spark, data_dir, scale, "stored_observations"):
        offset = offsets.get(r["city_id"])
        at = local(r["datetime_unix"], offset)
        if at and at.date() <= LAST_PUBLISHED_DAY and any(lo <= hours(offset) <= hi for lo, hi in ranges):
            sun = {c: local(r[c.replace("local", "unix")], offset) for c in SUN}
            days[r["city_id"], at.date()].append(r | sun)
    stored = defaultdict(list)
    for r in rows(spark, data_dir, scale, "stored_daily"):
        if r["city_id"] is not None and r["date_local"] is not None:
            stored[r["city_id"], r["date_local"]].append(stored_rollup(r))
    want = {}
    for key in days.keys() | stored.keys():
        if key not in days:
            want[key] = ("dropped", 0, (None,) * 17)
            continue
        fresh = rolled(days[key])
        change = "added" if key not in stored else "same" if all(s == fresh for s in stored[key]) else "revised"
        want[key] = (change, len(days[key]), fresh)
    got = mart_rebuild(spark, f"{data_dir}/{scale}").collect()
    assert {(r.city_id, r.date_local): (r.change, r.facts, stored_rollup(r.asDict())) for r in got} == want
    assert len(got) == len(want) and {c for c, _, _ in want.values()} >= changes


def test_rebuilding_again_changes_nothing_and_leaves_one_version(spark, data_dir, tmp_root):
    read = lambda name: read_input(spark, f"{data_dir}/sf0.001", name)
    inputs = [read("stored_observations"), read("stored_cities"), read("publish_waves"), LAST_PUBLISHED_DAY]
    mart = Warehouse(spark, tmp_root)
    before = spark.createDataFrame(rebuild_mart(mart, *inputs).collect(), mart.full_schema(ROLLUPS))
    assert len(mart.versions(ROLLUPS)) == len(mart.versions(FACTS)) == 1 and mart.read(FACTS).count() > 100
    again = rollup_changes(rebuild_mart(mart, *inputs), mart.read(FACTS), before)
    assert {r.change for r in again.select("change").distinct().collect()} == {"same"}


def test_publishing_goes_on_after_a_rebuild(spark, data_dir, tmp_root):
    folder = f"{data_dir}/sf0.001"
    mart = Warehouse(spark, tmp_root)
    for stored, (name, _) in SEEDS.items():
        mart.replace(read_input(spark, folder, stored), name)
    read = lambda name: read_input(spark, folder, name)
    rebuild_mart(mart, read("stored_observations"), read("stored_cities"), read("publish_waves"), LAST_PUBLISHED_DAY)
    rollups = mart.read(ROLLUPS).count()
    added = publish(spark, tmp_root, datetime(2024, 3, 2, 17, 15))
    assert added["facts"] > 0 and added["daily"] > 0
    assert mart.read(ROLLUPS).count() == rollups + added["daily"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_publish_after_reset(spark, data_dir, scale):
    """The mart after a reset, refilled and continued run by run."""
    cities = {c["city_id"]: c for c in rows(spark, data_dir, scale, "logged_cities")}
    waves = {w["run_hour"]: (w["min_offset_hours"], w["max_offset_hours"]) for w in rows(spark, data_dir, scale, "publish_waves")}
    utc = lambda at: at.astimezone(timezone.utc).replace(tzinfo=None)

    def offset(city, at):
        former = city["changed_at"] is not None and at < utc(city["changed_at"])
        return city["former_timezone" if former else "timezone"]

    def facts(at, served, wanted):
        for r in history:
            city = cities.get(r["city_id"])
            own = city and offset(city, at)
            when = local(r["datetime_unix"], own)
            if own is not None and when and r["loaded_at"] and utc(r["loaded_at"]) < at and served(hours(own)) and wanted(when.date(), hours(own)):
                yield r | {c: local(r[c.replace("datetime_local", "unix")], own) for c in SUN} | {"day": (r["city_id"], when.date())}

    history = rows(spark, data_dir, scale, "logged_history")
    mart, days, rollups = set(), defaultdict(list), {}

    def publish_facts(at, served, wanted):
        for f in list(facts(at, served, wanted)):
            if f["observation_id"] not in mart:
                mart.add(f["observation_id"])
                days[f["day"]].append(f)
        for day, own in days.items():
            if day not in rollups:
                rollups[day] = (len(own), rolled(own))

    publish_facts(RESET_AT, lambda h: any(lo <= h <= hi for lo, hi in waves.values()), lambda day, h: day < RESET_AT.date())
    runs = [r for r in rows(spark, data_dir, scale, "publish_runs") if r["status"] == "succeeded" and utc(r["as_of"]) > RESET_AT]
    for run in sorted(runs, key=lambda r: r["as_of"]):
        if run["run_hour"] in waves:
            lo, hi = waves[run["run_hour"]]
            at = utc(run["as_of"])
            publish_facts(at, lambda h: lo <= h <= hi, lambda day, h: day == (at + timedelta(hours=h)).date() - timedelta(days=1))
    got = publish_after_reset(spark, f"{data_dir}/{scale}").collect()
    assert {(r.city_id, r.date_local): (r.facts, stored_rollup(r.asDict())) for r in got} == rollups
    assert len(got) == len(rollups) > 100


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_replay_vs_stored(spark, data_dir, scale):
    cities = {c["city_id"]: c for c in rows(spark, data_dir, scale, "logged_cities")}
    waves = {w["run_hour"]: (w["min_offset_hours"], w["max_offset_hours"]) for w in rows(spark, data_dir, scale, "publish_waves")}
    history = defaultdict(list)
    for r in rows(spark, data_dir, scale, "logged_history"):
        history[r["city_id"]].append(r)
    mart, by_day, rollups = {}, defaultdict(list), {}
    runs = [r for r in rows(spark, data_dir, scale, "publish_runs") if r["status"] == "succeeded"]
    for run in sorted(runs, key=lambda r: r["as_of"]):
        if run["run_hour"] not in waves:
            continue
        lo, hi = waves[run["run_hour"]]
        for city_id, city in cities.items():
            former = city["changed_at"] is not None and run["as_of"] < city["changed_at"]
            offset = city["former_timezone" if former else "timezone"]
            if offset is None or not lo <= hours(offset) <= hi:
                continue
            as_of = run["as_of"].astimezone(timezone.utc).replace(tzinfo=None)
            yesterday = (as_of + timedelta(hours=hours(offset))).date() - timedelta(days=1)
            for r in history[city_id]:
                at = local(r["datetime_unix"], offset)
                if r["observation_id"] in mart or r["loaded_at"] is None or r["loaded_at"] >= run["as_of"] or not at or at.date() != yesterday:
                    continue
                sun = {c: local(r[c.replace("datetime_local", "unix")], offset) for c in SUN}
                mart[r["observation_id"]] = fact = r | sun | {"datetime_local": at}
                by_day[city_id, yesterday].append(fact)
            for city_day, facts in by_day.items():
                if city_day[0] == city_id and city_day[1] >= yesterday and city_day not in rollups:
                    rollups[city_day] = rolled(facts)

    counts = defaultdict(lambda: [0, 0, 0])
    day = lambda f: (f["city_id"], None if f["datetime_local"] is None else f["datetime_local"].date())
    stored = {f["observation_id"]: f for f in rows(spark, data_dir, scale, "logged_facts")}
    for key in mart.keys() | stored.keys():
        if key not in stored:
            counts[day(mart[key])][0] += 1
        elif key not in mart:
            counts[day(stored[key])][1] += 1
        elif any(mart[key][c] != stored[key][c] for c in FACT_COLUMNS):
            counts[day(mart[key])][2] += 1
    daily = defaultdict(list)
    for r in rows(spark, data_dir, scale, "logged_daily"):
        daily[r["city_id"], r["date_local"]].append(stored_rollup(r))
    want = {}
    for key in counts.keys() | rollups.keys() | daily.keys():
        if key in rollups and key in daily:
            status = "same" if all(d == rollups[key] for d in daily[key]) else "changed"
        else:
            status = "missing" if key in rollups else "extra" if key in daily else "none"
        if status != "same" or key in counts:
            want[key] = (*counts.get(key, (0, 0, 0)), status)
    got = replay_vs_stored(spark, f"{data_dir}/{scale}").collect()
    assert {(r.city_id, r.date_local): tuple(r)[2:] for r in got} == want
    assert len(got) == len(want) > 0
