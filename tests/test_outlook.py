"""Climate zones are settled, forecasts beat repeating the last day and know nothing of the future, and storms hold however rows arrive."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteomart.functions import local_date
from meteomart.plans import outlook
from meteomart.streaming import storms


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_zones_are_settled_and_numbered_by_warmth(spark, data_dir, scale):
    got = outlook.climate_zones(spark, f"{data_dir}/{scale}").toPandas()
    points = got[list(outlook.CLIMATE)].to_numpy()
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    zones = got["zone"].to_numpy()
    assert sorted(set(zones)) == list(range(1, min(5, len(np.unique(points, axis=0))) + 1))
    centres = np.array([points[zones == z].mean(axis=0) for z in sorted(set(zones))])
    distances = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (distances[np.arange(len(zones)), zones - 1] <= distances.min(axis=1) + 1e-6).all()
    assert got.groupby("zone")["mean_temperature"].mean().is_monotonic_increasing


def test_equal_and_missing_climates(spark):
    rows = "city_id bigint, temperature decimal(10,4), humidity decimal(10,4), wind_speed decimal(10,4)"
    same = spark.createDataFrame([(k, 5, 50, 3) for k in range(4)], "city_id bigint, temperature int, humidity int, wind_speed int")
    assert {r.zone for r in outlook.zones_of_cities(same).collect()} == {1}
    assert outlook.zones_of_cities(spark.createDataFrame([], rows)).count() == 0


def test_like_cities_are_the_same_in_any_blocks(spark, monkeypatch):
    numbers = np.random.default_rng(3)
    means = numbers.normal(10, 5, (40, 30)) + 3 * np.sin(np.arange(30))
    means[numbers.random(means.shape) < 0.3] = np.nan
    means[4] = means[17] = means[31]  # ties
    means[7] = 5.1  # never changes
    means[8, 12:] = 7.3  # changes only on days that some others lack
    means[9, 5] = 1e6
    means[10, 9:] = np.nan  # too few days
    rows = [(k, date(2024, 2, 1) + timedelta(d), float(v)) for (k, d), v in np.ndenumerate(means) if not np.isnan(v)]
    want = []
    for a, one in enumerate(means):
        like = []
        for b, other in enumerate(means):
            both = ~np.isnan(one) & ~np.isnan(other)
            if a != b and both.sum() >= 10 and np.ptp(one[both]) > 0 and np.ptp(other[both]) > 0:
                like.append((-round(np.corrcoef(one[both], other[both])[0, 1], 9), b, both.sum()))
        want += [(a, k + 1, b, -r, n) for k, (r, b, n) in enumerate(sorted(like)[:3])]
    days = spark.createDataFrame(rows, "city_id bigint, day date, mean double")
    for block in (7, 1000):
        monkeypatch.setattr(outlook, "BLOCK", block)
        got = outlook.like_cities(days).collect()
        assert sorted((r.city_id, r.rank, r.similar_city_id, round(r.correlation, 9), r.days) for r in got) == want
    assert outlook.like_cities(days.limit(0)).count() == 0


def test_comparing_cities_moves_no_row_for_each_pair(spark):
    def shuffled() -> dict[str, int]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {files.apply(k).getPath(): files.apply(k).length() for k in range(files.size())}

    numbers = np.random.default_rng(4).normal(size=(400, 40))
    rows = [(k, date(2024, 2, 1) + timedelta(d), float(v)) for (k, d), v in np.ndenumerate(numbers)]
    days = spark.createDataFrame(rows, "city_id bigint, day date, mean double")
    before = shuffled()
    assert outlook.like_cities(days).count() == 3 * 400
    moved = sum(size for path, size in shuffled().items() if path not in before)
    pairs = math.comb(400, 2)
    assert 0 < moved < 16 * pairs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_the_last_day(spark, data_dir, scale):
    facts = spark.read.parquet(f"{data_dir}/{scale}/logged_facts.parquet")
    days = outlook.day_means(facts, local_date("datetime_local"))
    got = {(r.city_id, r.date_local): r for r in outlook.next_day_means(days).collect()}
    last = {(r.city_id, r.day): r["mean"] for r in days.withColumn("day", F.date_add("day", 1)).collect()}
    assert got.keys() == {k for k in last if k[1] >= outlook.FIRST_FORECAST}
    known = [(r.forecast, r.actual, last[k]) for k, r in got.items() if r.actual is not None]
    error, plain = (np.mean([abs(r[n] - r[1]) for r in known]) for n in (0, 2))
    print(scale, len(known), error / plain)
    assert error <= 0.9 * plain

    end = date(2024, 3, 20)
    early = {(r.city_id, r.date_local): r.forecast for r in outlook.next_day_means(days.where(F.col("day") < F.lit(end))).collect()}
    assert early and all(got[k].forecast == f for k, f in early.items())


def test_storms_do_not_depend_on_how_rows_arrive(spark, tmp_path):
    hour, start = 3600, 1_709_337_600 - 3 * 3600
    rows = [(1, start, 1000), (1, start + 6 * hour, 988), (1, start + 12 * hour, 976), (1, start + 18 * hour + 1, 960), (1, start + 18 * hour + 1, 960), (2, start, 1000), (2, start + 6 * hour + 1, 900), (2, None, 1), (None, start, 1)]
    table = spark.createDataFrame(rows, "city_id bigint, datetime_unix bigint, pressure int").withColumn("pressure", F.col("pressure").cast("decimal(10,4)"))
    source = str(tmp_path / "source")
    stream = lambda: spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(source)
    late, early = table.where(F.col("datetime_unix") == start), table.where(~F.col("datetime_unix").eqNullSafe(start))
    early.coalesce(1).write.parquet(source)
    assert storms.announced_storms(storms.collect_readings(stream(), str(tmp_path / "out"))).count() == 1
    late.coalesce(1).write.mode("append").parquet(source)
    got = storms.announced_storms(storms.collect_readings(stream(), str(tmp_path / "out"))).collect()
    assert [(r.city_id, r.warnings, int(r.deepest_fall), (r.ended_at - r.started_at).seconds) for r in got] == [(1, 2, 12, 6 * hour)]
