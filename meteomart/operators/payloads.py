"""Parse, flatten, validate and conform response bodies.

The per-row JSON handling of a polling client is replaced by one
``from_json`` pass with a fixed schema: keys the loads do not read are
ignored, values are rounded to the column scale, and a value that overflows
``decimal(10,4)`` or has the wrong type is nulled and flagged in the
corrupt-record field, which validation checks before any default is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteomart.schemas import CONDITIONS, CORRUPT, MAX_LENGTH, PAYLOAD, STG_COLUMNS

PARSED = "_payload"
RAIN_PRESENT = "_rain_present"
SNOW_PRESENT = "_snow_present"

# Reasons a payload is rejected, in the order they are tested.
REASONS = ["http_error", "unparseable", "bad_value", "missing_field", "too_long"]

# Fields that may be absent; an absent value counts as 0.
OPTIONAL = ["wind_gust", "rain_1h", "snow_1h"]


def parse_payloads(df: DataFrame, body: str = "body", conditions: str = CONDITIONS) -> DataFrame:
    """Adds the parsed body as the struct column ``_payload``.

    ``conditions`` is the key under which the feed lists sky conditions.

    The parse is the one generated row of a one-element array. A filter
    or projection above a generator cannot be rewritten into it, so
    Catalyst cannot copy the ``from_json`` call into every field that is
    read later: each body is parsed exactly once.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    keys = T.StructType([T.StructField(conditions if f.name == CONDITIONS else f.name, f.dataType) for f in PAYLOAD.fields])
    parsed = F.from_json(F.col(body), keys, opts).cast(PAYLOAD)
    return df.select("*", F.explode(F.array(parsed)).alias(PARSED))


def _flat_fields(p: Column) -> list[Column]:
    w0 = F.get(p[CONDITIONS], 0)
    main, wind, sys = p["main"], p["wind"], p["sys"]
    exprs = {
        "coord_lon": p["coord"]["lon"],
        "coord_lat": p["coord"]["lat"],
        "condition_id": w0["id"],
        "condition_main": w0["main"],
        "condition_description": w0["description"],
        "condition_icon": w0["icon"],
        "main_temp": main["temp"],
        "main_feels_like": main["feels_like"],
        "main_temp_min": main["temp_min"],
        "main_temp_max": main["temp_max"],
        "main_pressure": main["pressure"],
        "main_humidity": main["humidity"],
        "main_sea_level": main["sea_level"],
        "main_grnd_level": main["grnd_level"],
        "visibility": p["visibility"],
        "wind_speed": wind["speed"],
        "wind_deg": wind["deg"],
        "wind_gust": wind["gust"],
        "clouds_all": p["clouds"]["all"],
        "rain_1h": p["rain"]["1h"],
        "snow_1h": p["snow"]["1h"],
        "dt": p["dt"],
        "sys_country": sys["country"],
        "sys_sunrise": sys["sunrise"],
        "sys_sunset": sys["sunset"],
        "timezone": p["timezone"],
        "city_id": p["id"],
        "city_name": p["name"],
    }
    return [exprs[name].cast(t).alias(name) for name, t in STG_COLUMNS]


def flatten_payloads(df: DataFrame, col: str = PARSED) -> DataFrame:
    """Turns the parsed struct into the 28 flat staging columns.

    Optional values stay null here; ``default_optionals`` fills them after
    validation. The other columns of ``df`` are kept, except the struct.
    """
    p = F.col(col)
    top = [p[f.name] for f in PAYLOAD.fields if f.name not in ("poll_seq", CORRUPT)]
    keep = [F.col(c) for c in df.columns if c != col]
    return df.select(
        *keep,
        *_flat_fields(p),
        p["rain"].isNotNull().alias(RAIN_PRESENT),
        p["snow"].isNotNull().alias(SNOW_PRESENT),
        p[CORRUPT].alias(CORRUPT),
        (~F.greatest(*[c.isNotNull() for c in top])).alias("_empty"),
    )


def invalid_reason(df: DataFrame) -> Column:
    """The first reason a flattened payload is invalid, or null.

    Every field is required except ``wind.gust``, ``rain`` and ``snow``;
    ``rain.1h`` (``snow.1h``) is required when ``rain`` (``snow``) is present.
    """
    required = [
        F.col(name).isNull()
        for name, _ in STG_COLUMNS
        if name not in OPTIONAL
    ]
    required.append(F.col(RAIN_PRESENT) & F.col("rain_1h").isNull())
    required.append(F.col(SNOW_PRESENT) & F.col("snow_1h").isNull())
    too_long = [F.length(F.col(c)) > n for c, n in MAX_LENGTH.items()]
    status = (
        (F.col("http_status").isNotNull() & (F.col("http_status") != 200))
        if "http_status" in df.columns
        else F.lit(False)
    )
    corrupt = F.col(CORRUPT).isNotNull()
    return (
        F.when(status, F.lit("http_error"))
        .when(corrupt & F.col("_empty"), F.lit("unparseable"))
        .when(corrupt, F.lit("bad_value"))
        .when(F.greatest(*required), F.lit("missing_field"))
        .when(F.greatest(*too_long), F.lit("too_long"))
    )


def with_reason(df: DataFrame) -> DataFrame:
    """Adds the ``reason`` column (null for a valid payload).

    Like the parse, the reason is a generated column: a later filter on it
    stays a test of one column, instead of being rewritten into a test of
    every field, whose inferred constraints grow with each renamed column.
    """
    return df.select("*", F.explode(F.array(invalid_reason(df))).alias("reason"))


def validate_payloads(
    df: DataFrame, on_invalid: str = "fail"
) -> tuple[DataFrame, DataFrame]:
    """Splits flattened payloads into ``(good, bad)``.

    ``bad`` holds ``poll_seq``, ``run_id`` when present and ``reason``.
    ``on_invalid="fail"`` raises if any payload is invalid, as one bad
    response aborts a poll; ``"quarantine"`` returns both sides.
    """
    checked = with_reason(df) if "reason" not in df.columns else df
    good = checked.where(F.col("reason").isNull()).drop("reason")
    ids = [c for c in ("poll_seq", "run_id") if c in checked.columns]
    bad = checked.where(F.col("reason").isNotNull()).select(*ids, "reason")
    if on_invalid == "fail":
        if bad.limit(1).count():
            sample = bad.limit(5).collect()
            raise ValueError(f"invalid payloads, for example {sample}")
    elif on_invalid != "quarantine":
        raise ValueError(f"unknown on_invalid mode {on_invalid!r}")
    return good, bad


def default_optionals(df: DataFrame) -> DataFrame:
    """An absent gust, rain or snow value becomes 0; drops the parse flags."""
    zero = F.lit(0).cast("decimal(10,4)")
    out = df
    for c in OPTIONAL:
        out = out.withColumn(c, F.coalesce(F.col(c), zero))
    return out.drop(RAIN_PRESENT, SNOW_PRESENT, CORRUPT, "_empty")


def conform(df: DataFrame, schema) -> DataFrame:
    """Casts ``df`` to ``schema`` by name and in its column order.

    Decimals round half away from zero to the column scale; under ANSI mode
    a value too large for its column raises instead of being stored.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage(df: DataFrame, body: str = "body", conditions: str = CONDITIONS) -> DataFrame:
    """Parse, flatten and flag: one row per payload with ``reason``."""
    return with_reason(flatten_payloads(parse_payloads(df, body, conditions)))
