"""Staging and the history load against a plain-Python reading of every
landed line, on the generated and the odd tables."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from meteomart.plans import queries
from tests.helpers import conditions_key, landing_file

DEC_FIELDS = [
    ("coord", "lon"), ("coord", "lat"), ("main", "temp"), ("main", "feels_like"), ("main", "temp_min"),
    ("main", "temp_max"), ("main", "pressure"), ("main", "humidity"), ("main", "sea_level"),
    ("main", "grnd_level"), (None, "visibility"), ("wind", "speed"), ("wind", "deg"), ("wind", "gust"),
    ("clouds", "all"), ("rain", "1h"), ("snow", "1h"),
]
INT_FIELDS = [(None, "dt"), ("sys", "sunrise"), ("sys", "sunset"), (None, "timezone"), (None, "id")]
STR_FIELDS = [("sys", "country"), (None, "name")]
OPTIONAL = {("wind", "gust"), ("rain", "1h"), ("snow", "1h")}
LIMITS = {"main": 100, "description": 500, "icon": 3, "country": 2, "name": 100}


class Bad(Exception):
    pass


def dec(v):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float, str)):
        raise Bad
    try:
        d = Decimal(str(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        raise Bad from None
    if abs(d) >= Decimal(10) ** 6:
        raise Bad
    return d


def integer(v, bits=64):
    if v is None:
        return None
    if isinstance(v, bool) or not isinstance(v, int) or abs(v) >= 2 ** (bits - 1):
        raise Bad
    return v


def text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        raise Bad
    return v if isinstance(v, str) else json.dumps(v)


def get(doc, parent, key):
    node = doc if parent is None else doc.get(parent)
    if node is None:
        return None
    if not isinstance(node, dict):
        raise Bad
    return node.get(key)


def check(status, raw, conditions):
    """(reason, flat) for one landed line, following the validation rules."""
    if status is not None and status != 200:
        return "http_error", None
    try:
        doc = json.loads(raw)
    except ValueError:
        return "unparseable", None
    if not isinstance(doc, dict):
        return "unparseable", None
    flat = {}
    try:
        for parent, key in DEC_FIELDS:
            flat[(parent, key)] = dec(get(doc, parent, key))
        for parent, key in INT_FIELDS:
            flat[(parent, key)] = integer(get(doc, parent, key), 32 if key == "timezone" else 64)
        for parent, key in STR_FIELDS:
            flat[(parent, key)] = text(get(doc, parent, key))
        listed = doc.get(conditions)
        if listed is not None and not isinstance(listed, list):
            raise Bad
        for w in listed or []:
            if w is not None and not isinstance(w, dict):
                raise Bad
            if w:
                integer(w.get("id"))
                for k in ("main", "description", "icon"):
                    text(w.get(k))
    except Bad:
        return "bad_value", None
    w0 = (listed or [None])[0] or {}
    for k in ("id", "main", "description", "icon"):
        flat[("condition", k)] = w0.get(k) if k != "id" else integer(w0.get("id"))
        if k != "id":
            flat[("condition", k)] = text(w0.get(k))
    required = [k for k in flat if k not in OPTIONAL]
    if any(flat[k] is None for k in required):
        return "missing_field", None
    for parent in ("rain", "snow"):
        if doc.get(parent) is not None and flat[(parent, "1h")] is None:
            return "missing_field", None
    lengths = {"main": flat[("condition", "main")], "description": flat[("condition", "description")],
               "icon": flat[("condition", "icon")], "country": flat[("sys", "country")], "name": flat[(None, "name")]}
    if any(len(lengths[k]) > n for k, n in LIMITS.items()):
        return "too_long", None
    for k in OPTIONAL:
        if flat[k] is None:
            flat[k] = Decimal("0.0000")
    return None, flat


def brute(folder):
    lines = pd.read_parquet(landing_file(folder))
    lines = lines.sort_values(["poll_seq", "landed_at"]).drop_duplicates("poll_seq")
    out = {}
    for row in lines.itertuples():
        status = None if pd.isna(row.http_status) else int(row.http_status)
        out[int(row.poll_seq)] = (int(row.run_id) if not pd.isna(row.run_id) else None,) + check(status, row.body, conditions_key(folder))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staging_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = brute(folder)
    bad = {r.poll_seq: r.reason for r in queries.invalid_payloads(spark, folder).collect()}
    assert bad == {k: v[1] for k, v in want.items() if v[1] is not None}
    good = {r.poll_seq: r for r in queries.stage_payloads(spark, folder).collect()}
    assert set(good) == {k for k, v in want.items() if v[1] is None}
    for seq, r in good.items():
        flat = want[seq][2]
        assert r.main_temp == flat[("main", "temp")]
        assert r.wind_gust == flat[("wind", "gust")]
        assert r.rain_1h == flat[("rain", "1h")]
        assert r.dt == flat[(None, "dt")]
        assert r.city_name == flat[(None, "name")]
        assert r.condition_id == flat[("condition", "id")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_new_observations_match_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    want = brute(folder)
    runs = {}
    for seq, (run, reason, flat) in want.items():
        runs.setdefault(run if run is not None else seq, []).append((seq, reason, flat))
    accepted = []
    for run, items in runs.items():
        if any(reason is not None for _, reason, _ in items):
            continue
        cities = [f[(None, "id")] for _, _, f in items]
        texts = {}
        conflict = False
        for _, _, f in items:
            key = f[("condition", "id")]
            t = (f[("condition", "description")], f[("condition", "main")])
            conflict |= texts.setdefault(key, t) != t
        if len(cities) != len(set(cities)) or conflict:
            continue
        accepted.extend((seq, f) for seq, _, f in items)
    stored = pd.read_parquet(f"{folder}/stored_observations.parquet")
    seen = {(int(c), int(t)) for c, t in zip(stored.city_id, stored.datetime_unix)
            if not pd.isna(c) and not pd.isna(t)}
    first = {}
    for seq, f in sorted(accepted, key=lambda x: x[0]):
        first.setdefault((f[(None, "id")], f[(None, "dt")]), (seq, f))
    expect = {k: f[("main", "temp")] for k, (seq, f) in first.items() if k not in seen}
    got = {(r.city_id, r.datetime_unix): r.temperature for r in queries.dds_observations(spark, folder).collect()}
    assert got == expect
