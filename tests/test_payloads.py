"""Parsing, validation and conforming of response bodies."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meteomart.operators.incremental import accept_runs
from meteomart.operators.payloads import default_optionals, stage, validate_payloads
from tests.helpers import body, landed


def _reasons(spark, bodies, statuses=None):
    rows = [(i, i, b, (statuses or {}).get(i, 200)) for i, b in enumerate(bodies)]
    staged = stage(landed(spark, rows))
    return {r.poll_seq: r.reason for r in staged.select("poll_seq", "reason").collect()}


def test_valid_body_flattens_with_first_condition(spark):
    staged = default_optionals(stage(landed(spark, [(1, 1, body(), 200)])))
    r = staged.first()
    assert r.reason is None
    assert (r.condition_id, r.condition_main, r.condition_description, r.condition_icon) == (500, "Rain", "light rain", "10n")
    assert r.main_temp == Decimal("-10.0001")
    assert r.wind_gust == Decimal("0.0000")  # absent gust counts as 0
    assert r.rain_1h == Decimal("1.0000")
    assert r.snow_1h == Decimal("0.0000")
    assert r.city_name == "Test'ville"
    assert (r.city_id, r.dt, r.timezone) == (1, 1705251600, 25200)


def test_invalid_bodies_are_flagged(spark):
    # Made-up broken responses: an error page, a cut-off body and bad fields.
    bodies = [
        "<html><head><title>502</title></head><body>upstream</body></html>",
        json.dumps(body())[:120],
        body(conditions=[]),
        body(rain={"3h": 1}),
        body(main__sea_level=None),
        body(main__temp=1000000),
        body(name="x" * 101),
        body(wind__gust="x"),
        body(visibility=None),
        body(rain=0),
        {"cod": "404", "message": "city not found"},
        body(sys__country="XYZ"),
    ]
    got = _reasons(spark, bodies, statuses={10: 404})
    assert got == {
        0: "unparseable",
        1: "unparseable",
        2: "missing_field",
        3: "missing_field",
        4: "missing_field",
        5: "bad_value",
        6: "too_long",
        7: "bad_value",
        8: "missing_field",
        9: "bad_value",
        10: "http_error",
        11: "too_long",
    }


def test_lenient_but_exact_values(spark):
    bodies = [
        body(main__temp=1.00005),            # rounds half away from zero
        body(main__temp=-1.00005),
        body(rain=None, snow=None),          # absent precipitation
        body(wind__gust="7.5"),              # numeric text is a number
        body(name="Ünïcödé 'name'"),         # Unicode and apostrophes
    ]
    rows = default_optionals(stage(landed(spark, [(i, i, b, 200) for i, b in enumerate(bodies)])))
    got = {r.poll_seq: r for r in rows.collect()}
    assert all(r.reason is None for r in got.values())
    assert got[0].main_temp == Decimal("1.0001")
    assert got[1].main_temp == Decimal("-1.0001")
    assert got[2].rain_1h == Decimal("0.0000") and got[2].snow_1h == Decimal("0.0000")
    assert got[3].wind_gust == Decimal("7.5000")
    assert got[4].city_name == "Ünïcödé 'name'"


def test_pretty_printed_body_parses(spark):
    staged = stage(landed(spark, [(1, 1, json.dumps(body(), indent=2), 200)]))
    assert staged.first().reason is None


def test_validate_fail_mode_raises(spark):
    staged = stage(landed(spark, [(1, 1, body(conditions=[]), 200), (2, 2, body(), 200)]))
    with pytest.raises(ValueError):
        validate_payloads(staged, on_invalid="fail")
    good, bad = validate_payloads(staged, on_invalid="quarantine")
    assert [r.poll_seq for r in good.collect()] == [2]
    assert [(r.poll_seq, r.reason) for r in bad.collect()] == [(1, "missing_field")]


def test_each_body_is_parsed_once_in_the_plan(spark):
    # Filters on the validation result must not copy the parse into the
    # expressions of every field.
    staged = stage(landed(spark, [(1, 1, body(), 200)]))

    def parses(mode):
        accepted = default_optionals(accept_runs(staged, mode)).where(F.col("main_temp") > 0)
        return accepted._jdf.queryExecution().optimizedPlan().toString().count("from_json(")

    assert parses("quarantine") == 1
    # The run checks read the batch once more; staging is written to a
    # table before this in the ingest job.
    assert parses("reject_run") == 2


def test_runs_with_a_problem_are_rejected_whole(spark):
    rows = [
        (1, 10, body(id=1), 200),
        (2, 10, body(id=2, conditions=[]), 200),                  # run 10: invalid payload
        (3, 20, body(id=1), 200),
        (4, 20, body(id=1, dt=1705255200), 200),               # run 20: city twice
        (5, 30, body(id=1), 200),
        (6, 30, body(id=2, conditions=[{"id": 500, "main": "RAIN", "description": "light rain", "icon": "10n"}]), 200),
        (7, 40, body(id=1), 200),
        (8, 40, body(id=2), 200),                              # run 40: fine
    ]
    staged = stage(landed(spark, rows))
    kept = sorted(r.poll_seq for r in accept_runs(staged, "reject_run").collect())
    assert kept == [7, 8]
    quarantined = sorted(r.poll_seq for r in accept_runs(staged, "quarantine").collect())
    assert quarantined == [1, 3, 4, 5, 6, 7, 8]
    with pytest.raises(ValueError):
        accept_runs(staged, "fail")
