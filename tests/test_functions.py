"""Time arithmetic, wave selection, surrogate keys and exact means."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteomart.functions import (
    decimal_mean,
    epoch_to_local,
    epoch_to_utc,
    in_previous_local_day,
    in_wave,
    local_today,
    ntz_literal,
    ntz_to_epoch,
    offset_hours,
    surrogate_key,
)


def test_epoch_to_utc_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            epoch_to_utc(F.lit(1710037800)).alias("utc"),
            epoch_to_local(F.lit(1710037800), F.lit(19800)).alias("local"),
            ntz_to_epoch(ntz_literal("2024-03-10 02:30:00")).alias("back"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["utc"] == datetime(2024, 3, 10, 2, 30)
    assert row["local"] == datetime(2024, 3, 10, 8, 0)
    assert row["back"] == 1710037800


def test_offset_hours_truncates_toward_zero(spark):
    rows = spark.createDataFrame([(19800,), (-12600,), (25200,), (0,), (-3600,), (45900,)], "tz int")
    got = [r[0] for r in rows.select(offset_hours("tz")).collect()]
    assert got == [5, -3, 7, 0, -1, 12]


def test_wave_membership(spark):
    # Offsets 1, 2, 6, 7, 12 and 13 hours: no wave, 22, 22, 17, 17, no wave.
    df = spark.createDataFrame([(h,) for h in (1, 2, 6, 7, 12, 13)], "h int")
    got = df.select(in_wave("h", 17).alias("w17"), in_wave("h", 22).alias("w22"), in_wave("h", 18).alias("w18"))
    rows = got.collect()
    assert [r.w17 for r in rows] == [False, False, False, True, True, False]
    assert [r.w22 for r in rows] == [False, True, True, False, False, False]
    assert not any(r.w18 for r in rows)


def test_previous_local_day_bounds(spark):
    as_of = ntz_literal(datetime(2024, 1, 15, 17, 15))
    df = spark.createDataFrame(
        [(datetime(2024, 1, 14, 23, 59, 59),), (datetime(2024, 1, 15, 0, 0),),
         (datetime(2024, 1, 15, 23, 59, 59),), (datetime(2024, 1, 16, 0, 0),)],
        "ts timestamp_ntz",
    )
    got = df.select(
        in_previous_local_day("ts", F.lit(7), as_of).alias("in"),
        local_today(as_of, F.lit(7)).alias("today"),
    ).collect()
    assert [r["in"] for r in got] == [False, True, True, False]
    assert got[0]["today"] == date(2024, 1, 16)


def test_surrogate_key_packs_city_and_second(spark):
    row = spark.range(1).select(surrogate_key(F.lit(1), F.lit(1705251600)).alias("k")).first()
    assert row["k"] == 6000218896


def _exact(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    mean = sum(present) / Decimal(len(present))
    return mean.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def test_mean_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, Decimal("-10.0001")), (1, Decimal("-10.0002")), (2, Decimal("0.0001")), (2, Decimal("0.0002")),
         (3, None), (4, None), (4, Decimal("5"))],
        "g int, v decimal(10,4)",
    )
    got = {r.g: r.m for r in df.groupBy("g").agg(decimal_mean("v").alias("m")).collect()}
    assert got == {1: Decimal("-10.0002"), 2: Decimal("0.0002"), 3: None, 4: Decimal("5.0000")}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-999999, max_value=999999, places=4)),
                min_size=1, max_size=40))
def test_mean_matches_exact_decimal_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(10,4)")
    got = df.agg(decimal_mean("v").alias("m")).first()["m"]
    assert got == _exact(values)
