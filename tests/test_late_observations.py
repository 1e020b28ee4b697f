"""Late observations against a plain-Python replay of the publish log."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest

from meteomart.plans import queries
from tests.helpers import landing_file
from tests.test_stage_bruteforce import brute

WAVES = {17: (7, 12), 22: (2, 6)}


def accepted_seqs(lines):
    runs = {}
    for seq, (run, reason, flat) in lines.items():
        runs.setdefault(run if run is not None else seq, []).append((seq, reason, flat))
    keep = set()
    for items in runs.values():
        if any(reason is not None for _, reason, _ in items):
            continue
        cities = [f[(None, "id")] for _, _, f in items]
        texts, conflict = {}, False
        for _, _, f in items:
            t = (f[("condition", "description")], f[("condition", "main")])
            conflict |= texts.setdefault(f[("condition", "id")], t) != t
        if len(cities) == len(set(cities)) and not conflict:
            keep.update(seq for seq, _, _ in items)
    return keep


def utc(ts):
    return ts.tz_convert("UTC").tz_localize(None).to_pydatetime() if ts.tzinfo else ts.to_pydatetime()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_observations_match_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    lines = brute(folder)
    keep = accepted_seqs(lines)
    raw = pd.read_parquet(landing_file(folder))
    landed = {}
    for seq, at in zip(raw.poll_seq, raw.landed_at):
        if int(seq) in keep:
            landed[int(seq)] = min(landed.get(int(seq), utc(at)), utc(at))
    obs = {}
    for seq in sorted(keep):
        f = lines[seq][2]
        key = (f[(None, "id")], f[(None, "dt")])
        tz0, at0 = obs.get(key, (f[(None, "timezone")], landed[seq]))
        obs[key] = (tz0, min(at0, landed[seq]))
    stored = pd.read_parquet(f"{folder}/stored_observations.parquet")
    seen = {(int(c), int(t)) for c, t in zip(stored.city_id, stored.datetime_unix) if not pd.isna(c) and not pd.isna(t)}
    runs = pd.read_parquet(f"{folder}/publish_runs.parquet")
    days = [utc(a).date() for a in runs.as_of]
    first_day, last_day = min(days), max(days)
    slots = {}
    for at, hour, status in zip(runs.as_of, runs.run_hour, runs.status):
        if status != "succeeded" or hour not in WAVES:
            continue
        a = utc(at)
        for h in range(WAVES[hour][0], WAVES[hour][1] + 1):
            day = (a + timedelta(hours=h)).date() - timedelta(days=1)
            lo, hi = slots.get((hour, h, day), (a, a))
            slots[(hour, h, day)] = (min(lo, a), max(hi, a))
    want = set()
    for (city, dt), (tz, at) in obs.items():
        if (city, dt) in seen:
            continue
        h = int(tz / 3600)
        hour = next((k for k, (lo, hi) in WAVES.items() if lo <= h <= hi), None)
        if hour is None:
            continue
        local = datetime(1970, 1, 1) + timedelta(seconds=dt + tz)
        if not first_day <= local.date() <= last_day:
            continue
        slot = slots.get((hour, h, local.date()))
        if slot is None:
            status = "no_run"
        elif at > slot[1]:
            status = "missed"
        elif at > slot[0]:
            status = "rerun"
        else:
            continue
        want.add((city, local.date(), datetime(1970, 1, 1) + timedelta(seconds=dt), status))
    got = {(r.city_id, r.date_local, r.datetime_utc, r.status) for r in queries.late_observations(spark, folder).collect()}
    assert got == want
    assert scale == "odd" or "missed" in {s for *_, s in got}
