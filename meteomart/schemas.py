"""Schemas of the payloads and the warehouse layers.

Ids and epoch seconds are 64-bit; measures and coordinates are
``decimal(10,4)``; UTC and local wall-clock times are ``timestamp_ntz`` so
that no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(10, 4)
NTZ = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()

# The fifteen measures, in warehouse column order.
MEASURES = [
    "temperature",
    "temperature_feels_like",
    "temperature_min",
    "temperature_max",
    "pressure",
    "pressure_sea_level",
    "pressure_ground_level",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_direction",
    "wind_gust",
    "cloudiness",
    "precipitation_rain",
    "precipitation_snow",
]
DAILY_MEASURES = [m + "_daily" for m in MEASURES]

CORRUPT = "_corrupt_record"
# The key that lists a response's sky conditions, unless a feed names it otherwise.
CONDITIONS = "conditions"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# The JSON keys the loads read; other keys in a response are ignored.
PAYLOAD = _struct(
    ("coord", _struct(("lon", DEC), ("lat", DEC))),
    (
        CONDITIONS,
        T.ArrayType(_struct(("id", LONG), ("main", STR), ("description", STR), ("icon", STR))),
    ),
    (
        "main",
        _struct(
            ("temp", DEC),
            ("feels_like", DEC),
            ("temp_min", DEC),
            ("temp_max", DEC),
            ("pressure", DEC),
            ("humidity", DEC),
            ("sea_level", DEC),
            ("grnd_level", DEC),
        ),
    ),
    ("visibility", DEC),
    ("wind", _struct(("speed", DEC), ("deg", DEC), ("gust", DEC))),
    ("clouds", _struct(("all", DEC))),
    ("rain", _struct(("1h", DEC))),
    ("snow", _struct(("1h", DEC))),
    ("dt", LONG),
    ("sys", _struct(("country", STR), ("sunrise", LONG), ("sunset", LONG))),
    ("timezone", INT),
    ("id", LONG),
    ("name", STR),
    ("poll_seq", LONG),
    (CORRUPT, STR),
)

# A landed payload line: the response body plus collector metadata.
LANDED = _struct(
    ("poll_seq", LONG),
    ("run_id", LONG),
    ("fetched_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("landing_file", STR),
    ("requested_city", STR),
    ("http_status", INT),
    ("body", STR),
)

# Staging: one flat row per payload, in the order the loads consume it.
STG_COLUMNS = [
    ("coord_lon", DEC),
    ("coord_lat", DEC),
    ("condition_id", LONG),
    ("condition_main", STR),
    ("condition_description", STR),
    ("condition_icon", STR),
    ("main_temp", DEC),
    ("main_feels_like", DEC),
    ("main_temp_min", DEC),
    ("main_temp_max", DEC),
    ("main_pressure", DEC),
    ("main_humidity", DEC),
    ("main_sea_level", DEC),
    ("main_grnd_level", DEC),
    ("visibility", DEC),
    ("wind_speed", DEC),
    ("wind_deg", DEC),
    ("wind_gust", DEC),
    ("clouds_all", DEC),
    ("rain_1h", DEC),
    ("snow_1h", DEC),
    ("dt", LONG),
    ("sys_country", STR),
    ("sys_sunrise", LONG),
    ("sys_sunset", LONG),
    ("timezone", INT),
    ("city_id", LONG),
    ("city_name", STR),
]
STG = _struct(("poll_seq", LONG), ("run_id", LONG), *STG_COLUMNS)
# The staging table keeps every payload of the batch with its validation
# outcome (``reason`` is null for a valid one); optional values stay null.
STG_TABLE = _struct(*[(f.name, f.dataType) for f in STG.fields], ("reason", STR))

# Staging measure column -> history measure column.
STG_TO_MEASURE = dict(
    zip(
        [
            "main_temp",
            "main_feels_like",
            "main_temp_min",
            "main_temp_max",
            "main_pressure",
            "main_sea_level",
            "main_grnd_level",
            "main_humidity",
            "visibility",
            "wind_speed",
            "wind_deg",
            "wind_gust",
            "clouds_all",
            "rain_1h",
            "snow_1h",
        ],
        MEASURES,
    )
)

# Maximum text lengths of the staging columns (characters).
MAX_LENGTH = {
    "condition_main": 100,
    "condition_description": 500,
    "condition_icon": 3,
    "sys_country": 2,
    "city_name": 100,
}

# Staged lines of collector runs that may not have landed whole yet.
STG_WAITING = _struct(*[(f.name, f.dataType) for f in STG_TABLE.fields], ("fetched_at", T.TimestampType()), ("landed_at", T.TimestampType()))

# Runs of the staged batch that a run-by-run load rejects, with the problem.
# ``solo_seq`` is the poll_seq of a line without a run, which is its own run.
STG_REJECTED = _struct(("run_id", LONG), ("solo_seq", LONG), ("problem", STR))

# Landing files that batch loads have read; a file written anew counts as another one.
STG_FILES = _struct(("path", STR), ("modified", T.TimestampType()), ("bytes", LONG))

DDS_CITIES = _struct(
    ("city_id", LONG),
    ("city_name", STR),
    ("country_code", STR),
    ("longitude", DEC),
    ("latitude", DEC),
    ("timezone", INT),
)
DDS_CONDITIONS = _struct(
    ("condition_id", LONG),
    ("condition_name", STR),
    ("main_condition_name", STR),
)
DDS_OBSERVATIONS = _struct(
    ("observation_id", LONG),
    ("city_id", LONG),
    ("condition_id", LONG),
    ("datetime_utc", NTZ),
    ("datetime_unix", LONG),
    *[(m, DEC) for m in MEASURES],
    ("sunrise_datetime_utc", NTZ),
    ("sunrise_datetime_unix", LONG),
    ("sunset_datetime_utc", NTZ),
    ("sunset_datetime_unix", LONG),
)
CDM_DIM_CITY = _struct(
    ("city_id", LONG),
    ("city_name", STR),
    ("country_code", STR),
    ("longitude", DEC),
    ("latitude", DEC),
    ("utc_offset", INT),
)
CDM_DIM_CONDITION = DDS_CONDITIONS
CDM_FACT = _struct(
    ("observation_id", LONG),
    ("city_id", LONG),
    ("condition_id", LONG),
    ("datetime_local", NTZ),
    *[(m, DEC) for m in MEASURES],
    ("sunrise_datetime_local", NTZ),
    ("sunset_datetime_local", NTZ),
)
CDM_DAILY = _struct(
    ("rollup_id", LONG),
    ("city_id", LONG),
    ("date_local", T.DateType()),
    *[(m, DEC) for m in DAILY_MEASURES],
    ("sunrise_datetime_local", NTZ),
    ("sunset_datetime_local", NTZ),
)

# Warehouse tables: name -> (schema, primary key, partition column or None).
TABLES: dict[str, tuple[T.StructType, list[str], str | None]] = {
    "stg_polls": (STG_TABLE, [], None),
    "stg_rejected_runs": (STG_REJECTED, [], None),
    "stg_waiting": (STG_WAITING, [], None),
    "stg_files": (STG_FILES, ["path", "modified"], None),
    "dds_cities": (DDS_CITIES, ["city_id"], None),
    "dds_conditions": (DDS_CONDITIONS, ["condition_id"], None),
    "dds_observations": (DDS_OBSERVATIONS, ["observation_id"], "utc_date"),
    "cdm_dim_city": (CDM_DIM_CITY, ["city_id"], None),
    "cdm_dim_condition": (CDM_DIM_CONDITION, ["condition_id"], None),
    "cdm_facts": (CDM_FACT, ["observation_id"], "local_date"),
    "cdm_daily": (CDM_DAILY, ["rollup_id"], "date_local"),
}
# The tables that publish runs fill.
MART = [name for name in TABLES if name.startswith("cdm_")]

# Default publish waves: UTC run hour -> inclusive range of whole-hour offsets.
DEFAULT_WAVES: dict[int, tuple[int, int]] = {17: (7, 12), 22: (2, 6)}
