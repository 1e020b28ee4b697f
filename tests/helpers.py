"""Builders of small made-up payloads and tables for the tests."""

from __future__ import annotations

import copy
import glob
import json
import os
from datetime import datetime

from pyspark.sql import SparkSession

from meteomart.schemas import LANDED

# A made-up response for a city at UTC+7; tests vary copies of it.
BASE = {
    "coord": {"lon": 92.8, "lat": 56.0},
    "conditions": [
        {"id": 500, "main": "Rain", "description": "light rain", "icon": "10n"},
        {"id": 701, "main": "Mist", "description": "mist", "icon": "50n"},
    ],
    "main": {
        "temp": -10.0001, "feels_like": -15, "temp_min": -12, "temp_max": -9,
        "pressure": 1020, "humidity": 80, "sea_level": 1021, "grnd_level": 990,
    },
    "visibility": 10000,
    "wind": {"speed": 3, "deg": 350},
    "clouds": {"all": 75},
    "rain": {"1h": 1.0},
    "dt": 1705251600,
    "sys": {"country": "XX", "sunrise": 1705287000, "sunset": 1705311900},
    "timezone": 25200,
    "id": 1,
    "name": "Test'ville",
}


def landing_file(folder: str) -> str:
    """The path of the one ``<feed>_payloads`` table in a folder."""
    (path,) = glob.glob(f"{folder}/*_payloads.parquet")
    return path


def conditions_key(folder: str) -> str:
    """The key under which the responses of a folder's landing table list conditions."""
    return os.path.basename(landing_file(folder)).removesuffix("_payloads.parquet")


def body(**changes) -> dict:
    """A copy of ``BASE`` with dotted-path changes; ``None`` removes a key."""
    b = copy.deepcopy(BASE)
    for path, value in changes.items():
        keys = path.split("__")
        node = b
        for k in keys[:-1]:
            node = node[k]
        if value is None:
            node.pop(keys[-1], None)
        else:
            node[keys[-1]] = value
    return b


def landed(spark: SparkSession, rows: list[tuple]):
    """Landed lines from ``(poll_seq, run_id, body, http_status)`` tuples.

    ``body`` may be a dict (rendered as JSON) or raw text.
    """
    t0 = datetime(2024, 1, 15, 0, 0, 0)
    data = []
    for poll_seq, run_id, b, status in rows:
        text = b if isinstance(b, str) else json.dumps(b)
        data.append((poll_seq, run_id, t0, t0, "landing/test.jsonl", "city", status, text))
    return spark.createDataFrame(data, LANDED)


def hand_polls() -> list[dict]:
    """The five polls of the hand-computed case (city 1, UTC+7)."""
    p1 = body(dt=1705251599)
    p2 = body()
    p3 = body(main__temp=99)
    p4 = body(dt=1705337999, main__temp=-10.0002, main__temp_min=-14, wind__deg=10,
              wind__gust=6, rain=None, sys__sunset=1705311960)
    p5 = body(dt=1705338000)
    return [p1, p2, p3, p4, p5]
