"""What the days tell about each other: like cities, climate zones, a temperature map, and tomorrow's mean.

All of it starts from one mean a city and day, so hot cities are small before they are shuffled.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteomart.functions import epoch_to_utc, local_date
from meteomart.operators.joins import with_city
from meteomart.session import scratch_root

#: Days on which two cities must both have a mean to be compared, and how many like cities are named.
COMMON_DAYS = 10
LIKE_CITIES = 3
#: About how many cities are compared at once with as many others.
BLOCK = 1000
ZONES = 5
CLIMATE = {"mean_temperature": "temperature", "mean_humidity": "humidity", "mean_wind_speed": "wind_speed"}
EARTH_KM = 6371.0
#: The first day that is forecast; those before it are only learned from.
FIRST_FORECAST = date(2024, 3, 17)


def mean(name: str) -> Column:
    """The mean from an exact sum, so that equal days have equal means."""
    return F.sum(name).cast("double") / F.count(name)


def day_means(rows: DataFrame, day: Column) -> DataFrame:
    """``city_id``, ``day`` and ``mean``, the mean temperature, of each city and day that has one."""
    known = rows.select("city_id", day.alias("day"), "temperature").dropna()
    return known.groupBy("city_id", "day").agg(mean("temperature").alias("mean"))


def correlations_of_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``a`` with the same row of ``b`` over the days that both have; minus infinity where one never changes."""
    both = ~np.isnan(a) & ~np.isnan(b)
    first, row = both.argmax(axis=1), np.arange(len(a))

    def from_mean(means: np.ndarray) -> np.ndarray:
        # Taking off a value of the row first leaves exactly 0 where all are equal.
        off = np.where(both, means - means[row, first][:, None], 0.0)
        return np.where(both, off - (off.sum(axis=1) / both.sum(axis=1))[:, None], 0.0)

    x, y = from_mean(a), from_mean(b)
    spread = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    return np.where(spread > 0, (x * y).sum(axis=1) / np.where(spread > 0, spread, 1.0), -np.inf)


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``a`` with each row of ``b`` over the days that both have, and how many these are.

    Missing means are NaN. Pairs that can't be compared get minus infinity.
    """
    has_x, has_y = ((~np.isnan(m)).astype(float) for m in (a, b))
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (a, b))
    days = has_x @ has_y.T
    enough, n = days >= COMMON_DAYS, np.maximum(days, 1)
    sum_x, sum_y, squares_x, squares_y = x @ has_y.T, has_x @ y.T, x**2 @ has_y.T, has_x @ (y**2).T
    spread_x, spread_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    # Where the mean of the common days is far from that of all, these sums lose digits.
    sure = enough & (spread_x > 0.1 * squares_x) & (spread_y > 0.1 * squares_y)
    spread = np.sqrt(np.where(sure, spread_x, 1.0)) * np.sqrt(np.where(sure, spread_y, 1.0))
    r = np.where(sure, (x @ y.T - sum_x * sum_y / n) / spread, -np.inf)
    i, j = np.nonzero(enough & ~sure)
    for at in range(0, len(i), BLOCK):
        p, q = i[at : at + BLOCK], j[at : at + BLOCK]
        r[p, q] = correlations_of_pairs(a[p], b[q])
    return r, days.astype(np.int64)


def likest_of_blocks(key: tuple[int, int], cities: pd.DataFrame) -> pd.DataFrame:
    """The ``LIKE_CITIES`` likest cities of each city of two blocks in the other one; within one block, those before it and those after it."""
    cities = cities.sort_values("city_id")
    dates = np.unique(np.concatenate(cities["dates"].to_numpy()))
    means = np.full((len(cities), len(dates)), np.nan)
    for row, found, values in zip(means, cities["dates"], cities["means"]):
        row[np.searchsorted(dates, found)] = values
    (a, rows), (b, others) = ((cities["city_id"].to_numpy()[at], means[at]) for at in (cities["block"].to_numpy() == k for k in key))
    r, days = correlations(rows, others)
    if key[0] == key[1]:
        r[np.tril_indices(len(a))] = -np.inf
    r, likest = np.round(r, 12), []
    for ids, other_ids, left, common in ((a, b, r.copy(), days), (b, a, r.T.copy(), days.T)):
        city = np.arange(len(ids))
        for _ in range(LIKE_CITIES if left.size else 0):
            best = left.argmax(axis=1)  # of equal ones the first, which has the lowest id
            likest.append(pd.DataFrame({"city_id": ids, "similar_city_id": other_ids[best], "correlation": left[city, best], "days": common[city, best]}))
            left[city, best] = -np.inf
    likest = pd.concat(likest) if likest else pd.DataFrame({"city_id": a[:0], "similar_city_id": a[:0], "correlation": 0.0, "days": 0})
    return likest[likest["correlation"] > -np.inf]


def like_cities(days: DataFrame) -> DataFrame:
    """For each city the ``LIKE_CITIES`` whose day means correlate most with its own.

    Every two cities are compared, but no row is made for a pair: cities are
    dealt into blocks, each two blocks meet in one group, and only the likest
    cities leave it. Correlations are rounded to 12 places, as the order of adding
    up changes those behind them and would decide ties.
    """
    spark = days.sparkSession
    listed = days.groupBy("city_id").agg(F.collect_list(F.struct(F.unix_date("day").alias("date"), "mean")).alias("days"))
    listed = listed.where(F.size("days") >= COMMON_DAYS).select("city_id", F.col("days.date").alias("dates"), F.col("days.mean").alias("means"))
    path = scratch_root(spark, "days-of-cities")
    listed.write.parquet(path)
    cities = spark.read.schema(listed.schema).parquet(path)
    blocks = cities.count() // BLOCK + 1
    dealt = cities.withColumn("block", F.pmod(F.xxhash64("city_id"), F.lit(blocks)).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    groups = met.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    kind = days.schema["city_id"].dataType.simpleString()
    likest = groups.applyInPandas(likest_of_blocks, f"city_id {kind}, similar_city_id {kind}, correlation double, days bigint")
    rank = F.row_number().over(Window.partitionBy("city_id").orderBy(F.desc("correlation"), "similar_city_id"))
    return likest.withColumn("rank", rank).where(F.col("rank") <= LIKE_CITIES).select("city_id", "rank", "similar_city_id", "correlation", "days")


def settled_centres(points: DataFrame, names: list[str], zones: int) -> list[tuple[float, ...]]:
    """Centres of groups that are each the mean of the points nearest to it.

    The first centres are points far from each other. Each round is one
    aggregate over ``points``; a centre that lost all its points moves to the point
    farthest from all others, which ends in fewer distances each time.
    """
    place = F.struct(*names)

    def farthest(centres: list[tuple[float, ...]]) -> tuple[float, ...]:
        return tuple(points.agg(F.max(F.struct(nearest(centres, names)["distance"].alias("distance"), place.alias("place")))).first()[0]["place"])

    centres = [tuple(points.agg(F.min(place)).first()[0])]
    while len(centres) < zones:
        centres.append(farthest(centres))
    while True:
        found = points.groupBy(nearest(centres, names)["zone"].alias("zone")).agg(*[F.avg(n).alias(n) for n in names]).collect()
        moved = {r["zone"]: tuple(r[n] for n in names) for r in found}
        if len(moved) < zones:
            left = [moved[k] for k in sorted(moved)]
            while len(left) < zones:
                left.append(farthest(left))
            centres = left
            continue
        new = [moved[k] for k in range(zones)]
        if all(abs(x - y) < 1e-9 for c, n in zip(centres, new) for x, y in zip(c, n)):
            return centres
        centres = new


def nearest(centres: list[tuple[float, ...]], names: list[str]) -> Column:
    """Squared ``distance`` to the nearest centre, and its number as ``zone``."""
    return F.array_min(F.array(*[
        F.struct(sum(((F.col(n) - F.lit(x)) ** 2 for n, x in zip(names, c)), F.lit(0.0)).alias("distance"), F.lit(k).alias("zone")) for k, c in enumerate(centres)
    ]))


def zones_of_cities(history: DataFrame, zones: int = ZONES) -> DataFrame:
    """Cities grouped by their mean temperature, humidity and wind; zone 1 has the lowest mean temperature."""
    means = history.where("city_id is not null").groupBy("city_id").agg(*[mean(c).alias(n) for n, c in CLIMATE.items()]).dropna()
    path = scratch_root(history.sparkSession, "climates")
    means.write.parquet(path)
    cities = history.sparkSession.read.schema(means.schema).parquet(path)
    moments = cities.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in CLIMATE for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    scaled = {
        f"scaled_{n}": (F.col(n) - moments[f"avg_{n}"]) / moments[f"stddev_pop_{n}"] if moments[f"min_{n}"] != moments[f"max_{n}"] else F.lit(0.0)
        for n in CLIMATE
    }
    points = cities.withColumns(scaled)
    different = points.select(*scaled).distinct().limit(zones).count()
    if not different:
        return points.select("city_id", F.lit(1).alias("zone"), *CLIMATE)
    placed = points.withColumn("group", nearest(settled_centres(points, list(scaled), different), list(scaled))["zone"])
    warmth = placed.groupBy("group").agg(F.avg("mean_temperature").alias("warmth")).collect()
    order = [r["group"] for r in sorted(warmth, key=lambda r: (r["warmth"], r["group"]))]
    return placed.select("city_id", F.array_position(F.array(*map(F.lit, order)), F.col("group")).cast("int").alias("zone"), *CLIMATE)


def map_of_days(days: DataFrame, cities: DataFrame, step: int = 10) -> DataFrame:
    """Temperatures at grid points ``step`` degrees apart, from all cities with a mean of that day, near ones counting more."""
    known = cities.where("longitude between -180 and 180 and latitude between -90 and 90")
    placed = with_city(days, known, ["longitude", "latitude"])
    x, y = F.radians(F.col("longitude").cast("double")), F.radians(F.col("latitude").cast("double"))
    line = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high), F.lit(step)))
    points = placed.select("day", "mean", x.alias("x"), y.alias("y"), line(-180, 180 - step).alias("longitude")).withColumn("latitude", line(-90 + step, 90 - step))
    up, along = F.radians(F.col("latitude").cast("double")), F.radians(F.col("longitude").cast("double"))
    half = F.sin((up - F.col("y")) / 2) ** 2 + F.cos(up) * F.cos("y") * F.sin((along - F.col("x")) / 2) ** 2
    far = points.withColumn("km", 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))
    weight = 1 / F.greatest("km", F.lit(1.0)) ** 2
    return far.groupBy(F.col("day").alias("date_utc"), "longitude", "latitude").agg(
        (F.sum(weight * F.col("mean")) / F.sum(weight)).alias("temperature"), F.min("km").alias("nearest_km")
    )


def next_day_means(days: DataFrame, first: date = FIRST_FORECAST) -> DataFrame:
    """Each city's mean of a day, forecast from the days before, beside the true one.

    A city returns from its last mean to its usual one. How far it does so in a
    day is learned from all cities' days up to the last one, by least squares.
    """
    past = Window.partitionBy("city_id").orderBy("day")
    usual = days.withColumn("usual", F.avg("mean").over(past)).withColumn("off", F.col("mean") - F.col("usual"))
    before = lambda name: F.when(F.lag("day").over(past) == F.date_sub("day", 1), F.lag(name).over(past))
    steps = usual.withColumns({"was_off": before("off"), "was_usual": before("usual")})
    by_day = steps.groupBy("day").agg(
        F.sum(F.col("was_off") * (F.col("mean") - F.col("was_usual"))).alias("together"), F.sum(F.col("was_off") ** 2).alias("alone")
    )
    # One row a day, and so a small window however many cities there are.
    so_far = Window.partitionBy(F.lit(0)).orderBy("day")
    rates = by_day.select("day", F.coalesce(F.try_divide(F.sum("together").over(so_far), F.sum("alone").over(so_far)), F.lit(0.5)).alias("rate"))
    rate = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("rate")))
    forecast = F.round(F.col("usual") + rate * F.col("off"), 6)
    ahead = usual.join(rates, "day").select("city_id", F.date_add("day", 1).alias("date_local"), forecast.alias("forecast"))
    actual = days.select("city_id", F.col("day").alias("date_local"), F.col("mean").alias("actual"))
    return ahead.where(F.col("date_local") >= F.lit(first)).join(actual, ["city_id", "date_local"], "left")


def _history_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return day_means(spark.read.parquet(f"{tables_dir}/logged_history.parquet"), local_date(epoch_to_utc("datetime_unix")))


def similar_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-ins for each city in the logged history, should its feed fail."""
    return like_cities(_history_days(spark, tables_dir))


def climate_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate zones of the cities in the logged history."""
    return zones_of_cities(spark.read.parquet(f"{tables_dir}/logged_history.parquet"))


def temperature_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A world map of temperature for each day of the logged history."""
    return map_of_days(_history_days(spark, tables_dir), spark.read.parquet(f"{tables_dir}/stored_cities.parquet"))


def temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of each city's next day from the logged facts."""
    return next_day_means(day_means(spark.read.parquet(f"{tables_dir}/logged_facts.parquet"), local_date("datetime_local")))
