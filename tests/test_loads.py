"""The loads on small hand-built polls, one behaviour per test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from meteomart.operators.checks import key_violations, orphans
from meteomart.operators.incremental import accept_runs, matched_rows, upsert
from meteomart.operators.payloads import default_optionals, stage
from meteomart.plans.loads import (
    load_cdm_dim_city,
    load_cdm_facts,
    load_cdm_daily,
    load_dds_cities,
    load_dds_observations,
    load_dds_conditions,
)
from meteomart.schemas import CDM_DAILY, CDM_DIM_CITY, CDM_FACT, DDS_CITIES, DDS_CONDITIONS, DDS_OBSERVATIONS
from tests.helpers import body, hand_polls, landed

AS_OF = datetime(2024, 1, 15, 17, 15)


def accepted(spark, bodies, run_ids=None, mode="reject_run"):
    rows = [(i + 1, (run_ids or {}).get(i + 1, i + 1), b, 200) for i, b in enumerate(bodies)]
    return default_optionals(accept_runs(stage(landed(spark, rows)), mode))


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def publish_all(spark, stg, as_of=AS_OF, hour=None, history=None, cities=None, facts=None, daily=None):
    cities = load_dds_cities(stg, cities if cities is not None else empty(spark, DDS_CITIES))
    base = history if history is not None else empty(spark, DDS_OBSERVATIONS)
    hist = base.unionByName(load_dds_observations(stg, base))
    dim = load_cdm_dim_city(cities, empty(spark, CDM_DIM_CITY))
    facts = facts if facts is not None else empty(spark, CDM_FACT)
    new_facts = load_cdm_facts(hist, cities, facts, as_of, hour)
    all_facts = facts.unionByName(new_facts)
    daily = daily if daily is not None else empty(spark, CDM_DAILY)
    new_daily = load_cdm_daily(all_facts, dim, daily, as_of, hour)
    return hist, new_facts, new_daily


def test_hand_computed_case(spark):
    stg = accepted(spark, hand_polls())
    hist, facts, daily = publish_all(spark, stg)
    assert hist.count() == 4
    assert sorted(r.observation_id for r in facts.collect()) == [6000218896, (1 << 32) + 1705337999]
    conditions = load_dds_conditions(stg, empty(spark, DDS_CONDITIONS)).collect()
    assert [(r.condition_id, r.condition_name) for r in conditions] == [(500, "light rain")]
    rows = daily.collect()
    assert len(rows) == 1
    d = rows[0]
    assert d.date_local == date(2024, 1, 15)
    assert d.temperature_daily == Decimal("-10.0002")
    assert d.temperature_min_daily == Decimal("-13.0000")
    assert d.precipitation_rain_daily == Decimal("0.5000")
    assert d.precipitation_snow_daily == Decimal("0.0000")
    assert d.wind_direction_daily == Decimal("180.0000")
    assert d.wind_gust_daily == Decimal("3.0000")
    assert d.sunrise_datetime_local == datetime(2024, 1, 15, 9, 50)
    assert d.sunset_datetime_local == datetime(2024, 1, 15, 16, 45)
    # The repeat of poll 2 with temp 99 was skipped: the first version wins.
    temps = {r.datetime_unix: r.temperature for r in hist.collect()}
    assert temps[1705251600] == Decimal("-10.0001")


def test_hour_without_wave_loads_no_facts(spark):
    stg = accepted(spark, hand_polls())
    _, facts, daily = publish_all(spark, stg, as_of=datetime(2024, 1, 15, 18, 15))
    assert facts.count() == 0 and daily.count() == 0


def test_offsets_outside_waves_never_publish(spark):
    # Each city observes at 01:00 local time on 2024-01-15.
    polls = [body(id=i, timezone=tz, dt=1705276800 + 3600 - tz) for i, tz in
             [(1, 3600), (2, 7200), (6, 21600), (7, 25200), (12, 43200), (13, 46800)]]
    stg = accepted(spark, polls)
    _, f17, _ = publish_all(spark, stg, as_of=AS_OF, hour=17)
    _, f22, _ = publish_all(spark, stg, as_of=datetime(2024, 1, 15, 22, 15), hour=22)
    assert sorted(r.city_id for r in f17.collect()) == [7, 12]
    assert sorted(r.city_id for r in f22.collect()) == [2, 6]


def test_half_hour_offsets_keep_their_minutes(spark):
    stg = accepted(spark, [body(id=5, timezone=19800, dt=1705339800), body(id=6, timezone=-12600, dt=1705339800)])
    dim = load_cdm_dim_city(load_dds_cities(stg, empty(spark, DDS_CITIES)), empty(spark, CDM_DIM_CITY))
    assert {r.city_id: r.utc_offset for r in dim.collect()} == {5: 5, 6: -3}
    # +5:30 is in the 22 wave; 2024-01-15 17:30 UTC is 23:00 local on the 15th.
    _, facts, _ = publish_all(spark, stg, as_of=datetime(2024, 1, 15, 22, 15), hour=22)
    assert [r.datetime_local for r in facts.collect()] == [datetime(2024, 1, 15, 23, 0)]


def test_offset_change_applies_at_publish(spark):
    first = accepted(spark, [body()])
    cities = load_dds_cities(first, empty(spark, DDS_CITIES))
    history = load_dds_observations(first, empty(spark, DDS_OBSERVATIONS))
    moved = accepted(spark, [body(timezone=28800, dt=1705255200)])
    cities2 = load_dds_cities(moved, cities)
    facts = load_cdm_facts(history, cities2, empty(spark, CDM_FACT), AS_OF, 17)
    # With +8 the observation at 17:00 UTC on the 14th is 01:00 on the 15th.
    assert [r.datetime_local for r in facts.collect()] == [datetime(2024, 1, 15, 1, 0)]


def test_last_poll_wins_dimensions_first_poll_wins_history(spark):
    stg = accepted(spark, [body(), body(name="Newville", main__temp=5)])
    cities = load_dds_cities(stg, empty(spark, DDS_CITIES)).collect()
    assert [r.city_name for r in cities] == ["Newville"]
    hist = load_dds_observations(stg, empty(spark, DDS_OBSERVATIONS)).collect()
    assert [r.temperature for r in hist] == [Decimal("-10.0001")]


def test_repeated_city_in_one_run_rejects_the_run(spark):
    stg = accepted(spark, [body(), body(dt=1705255200), body(id=2)], run_ids={1: 7, 2: 7, 3: 8})
    assert sorted(r.city_id for r in stg.collect()) == [2]


def test_conditions_are_distinct_and_upserted(spark):
    stg = accepted(spark, [body(id=1), body(id=2)], run_ids={1: 1, 2: 1})
    conds = load_dds_conditions(stg, empty(spark, DDS_CONDITIONS)).collect()
    assert len(conds) == 1
    stored = spark.createDataFrame([(500, "old wording", "Rain"), (800, "clear sky", "Clear")], DDS_CONDITIONS)
    merged = {r.condition_id: r.condition_name
              for r in load_dds_conditions(stg, stored).collect()}
    assert merged == {500: "light rain", 800: "clear sky"}


def test_city_missing_from_later_poll_stays(spark):
    cities = load_dds_cities(accepted(spark, [body(id=1), body(id=2)]), empty(spark, DDS_CITIES))
    later = load_dds_cities(accepted(spark, [body(id=2, name="Renamed")]), cities)
    assert {r.city_id: r.city_name for r in later.collect()} == {1: "Test'ville", 2: "Renamed"}


def test_upsert_never_deletes_and_overwrites_all_attributes(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "n", 0)], "k int, v string, w int")
    source = spark.createDataFrame([(2, None, 20), (3, "c", 3)], "k int, v string, w int")
    got = sorted(upsert(target, source, "k").collect(), key=repr)
    assert got == sorted([(1, "a", 1), (2, None, 20), (3, "c", 3), (None, "n", 0)], key=repr)
    assert [r.k for r in matched_rows(source, target, "k").collect()] == [2]


def test_late_fact_after_rerun_leaves_daily_stale(spark):
    stg = accepted(spark, hand_polls()[:2])
    hist, facts, daily = publish_all(spark, stg)
    late = accepted(spark, [body(dt=1705330800, main__temp=20)])
    hist2 = hist.unionByName(load_dds_observations(late, hist))
    cities = load_dds_cities(stg, empty(spark, DDS_CITIES))
    facts2 = load_cdm_facts(hist2, cities, facts, AS_OF, 17)
    assert facts2.count() == 1
    dim = load_cdm_dim_city(cities, empty(spark, CDM_DIM_CITY))
    daily2 = load_cdm_daily(facts.unionByName(facts2), dim, daily, AS_OF, 17)
    assert daily2.count() == 0


def test_daily_rolls_up_single_fact_days_and_today(spark):
    # A fact dated today is already in the mart: the rollup includes it.
    facts = spark.createDataFrame(
        [(1, 1, 500, datetime(2024, 1, 15, 3, 0)), (2, 1, 500, datetime(2024, 1, 16, 1, 0))],
        "observation_id long, city_id long, condition_id long, datetime_local timestamp_ntz",
    )
    for m in CDM_FACT.fieldNames()[4:]:
        facts = facts.withColumn(m, F.lit(None).cast(CDM_FACT[m].dataType))
    dim = spark.createDataFrame([(1, "c", "XX", None, None, 7)], CDM_DIM_CITY)
    daily = load_cdm_daily(facts, dim, empty(spark, CDM_DAILY), AS_OF, 17)
    assert sorted(r.date_local for r in daily.collect()) == [date(2024, 1, 15), date(2024, 1, 16)]


def test_key_and_orphan_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    assert sorted(key_violations(df, "k").collect(), key=repr) == sorted([(1, 2), (None, 1)], key=repr)
    facts = spark.createDataFrame([(1, 3), (2, 9), (3, None)], "observation_id int, city_id int")
    cities = spark.createDataFrame([(3,), (4,)], "city_id int")
    assert [r.observation_id for r in orphans(facts, cities, "city_id").collect()] == [2]


def test_polls_of_equal_order_keep_the_lowest_temperature(spark):
    """Two made-up lines of one poll, the colder one with the higher condition id."""
    sky = lambda n: [{"id": n, "main": "Rain", "description": "rain", "icon": "10n"}]
    lines = [(1, None, body(main__temp=20, conditions=sky(500)), 200), (1, None, body(main__temp=-20, conditions=sky(800)), 200)]
    stg = default_optionals(accept_runs(stage(landed(spark, lines)), "quarantine"))
    assert [float(r.temperature) for r in load_dds_observations(stg, empty(spark, DDS_OBSERVATIONS)).collect()] == [-20.0]
