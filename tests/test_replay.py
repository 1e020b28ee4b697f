"""The publish replay against a run-by-run replay in plain Python."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from meteomart.plans import queries
from tests.helpers import landing_file
from tests.test_late_observations import WAVES, accepted_seqs, utc
from tests.test_stage_bruteforce import brute


def python_replay(folder, with_daily=False):
    lines = brute(folder)
    keep = accepted_seqs(lines)
    raw = pd.read_parquet(landing_file(folder))
    copies = [(int(s), utc(at)) for s, at in zip(raw.poll_seq, raw.landed_at) if int(s) in keep]
    stored_c = pd.read_parquet(f"{folder}/stored_cities.parquet")
    base_tz = {int(c): int(t) for c, t in zip(stored_c.city_id, stored_c.timezone) if not pd.isna(t)}
    stored_o = pd.read_parquet(f"{folder}/stored_observations.parquet")
    history = {}
    temps = {}
    for wid, c, dt, t in zip(stored_o.iloc[:, 0], stored_o.city_id, stored_o.datetime_unix, stored_o.temperature):
        if pd.isna(c) or pd.isna(dt):
            continue
        history.setdefault((int(c), int(dt)), (int(wid), None))
        temps.setdefault(int(wid), None if pd.isna(t) else Decimal(str(t)))
    stored_keys = set(history)
    first_landing = {}
    for seq, at in copies:
        f = lines[seq][2]
        key = (f[(None, "id")], f[(None, "dt")])
        if key in stored_keys:
            continue
        first_landing[key] = min(first_landing.get(key, (at, seq)), (at, seq))
    for (c, dt), (at, seq) in first_landing.items():
        history[(c, dt)] = ((c << 32) + dt, at)
        temps[(c << 32) + dt] = lines[seq][2][("main", "temp")]
    stored_f = pd.read_parquet(f"{folder}/stored_facts.parquet")
    published = set(int(w) for w in stored_f.iloc[:, 0])
    day_facts = {}
    for c, local, t in zip(stored_f.city_id, stored_f.datetime_local, stored_f.temperature):
        if not pd.isna(c) and not pd.isna(local):
            day_facts.setdefault((int(c), local.date()), []).append(None if pd.isna(t) else Decimal(str(t)))
    stored_d = pd.read_parquet(f"{folder}/stored_daily.parquet")
    rolled = {(int(c), d) for c, d in zip(stored_d.city_id, stored_d.date_local) if not pd.isna(c)}
    daily_out = set()
    runs = pd.read_parquet(f"{folder}/publish_runs.parquet")
    after = datetime(2024, 3, 2)
    ok = sorted((utc(a), int(r), int(h)) for a, r, h, s in zip(runs.as_of, runs.run_id, runs.run_hour, runs.status)
                if s == "succeeded" and utc(a) > after)
    out = set()
    for run_at, run_id, hour in ok:
        dim = dict(base_tz)
        best = {}
        for seq, at in copies:
            if at < run_at:
                f = lines[seq][2]
                c = f[(None, "id")]
                if seq > best.get(c, (-1, None))[0]:
                    best[c] = (seq, f[(None, "timezone")])
        dim.update({c: tz for c, (_, tz) in best.items()})
        for (c, dt), (wid, at) in history.items():
            if wid in published or (at is not None and not at < run_at) or c not in dim:
                continue
            tz = dim[c]
            h = int(tz / 3600)
            lo, hi = WAVES.get(hour, (1, 0))
            if not lo <= h <= hi:
                continue
            local = datetime(1970, 1, 1) + timedelta(seconds=dt + tz)
            if local.date() != (run_at + timedelta(hours=h)).date() - timedelta(days=1):
                continue
            published.add(wid)
            out.add((run_id, wid, local))
            day_facts.setdefault((c, local.date()), []).append(temps[wid])
        for (c, d), values in list(day_facts.items()):
            if (c, d) in rolled or c not in dim:
                continue
            h = int(dim[c] / 3600)
            lo, hi = WAVES.get(hour, (1, 0))
            if not lo <= h <= hi or d < (run_at + timedelta(hours=h)).date() - timedelta(days=1):
                continue
            rolled.add((c, d))
            present = [v for v in values if v is not None]
            mean = (sum(present) / len(present)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) if present else None
            daily_out.add((run_id, c, d, mean))
    return (out, daily_out) if with_daily else out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_run_by_run_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.run_id, r.observation_id, r.datetime_local) for r in queries.publish_replay(spark, folder).collect()}
    want = python_replay(folder)
    assert got == want
    assert len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_rollups_match_run_by_run_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, want = python_replay(folder, with_daily=True)
    got = {(r.run_id, r.city_id, r.date_local, r.temperature_daily)
           for r in queries.publish_replay_daily(spark, folder).collect()}
    assert got == want
    assert len(got) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_changes_match_plain_python(spark, data_dir, scale):
    from tests.test_late_observations import accepted_seqs as accepted

    folder = f"{data_dir}/{scale}"
    lines = brute(folder)
    keep = accepted(lines)
    raw = pd.read_parquet(landing_file(folder))
    counts = {}
    for s in raw.poll_seq:
        if int(s) in keep:
            f = lines[int(s)][2]
            for attr, value in (("city_name", f[(None, "name")]), ("timezone", str(f[(None, "timezone")]))):
                key = (f[(None, "id")], attr, value)
                first, n = counts.get(key, (int(s), 0))
                counts[key] = (min(first, int(s)), n + 1)
    cities = pd.read_parquet(f"{folder}/stored_cities.parquet")
    stored = {}
    for c, name, tz in zip(cities.city_id, cities.city_name, cities.timezone):
        stored[(int(c), "city_name")] = None if pd.isna(name) else name
        stored[(int(c), "timezone")] = None if pd.isna(tz) else str(int(tz))
    want = {(c, a, v, stored.get((c, a)), first, n) for (c, a, v), (first, n) in counts.items()
            if stored.get((c, a)) != v}
    got = {tuple(r) for r in queries.city_changes(spark, folder).collect()}
    assert got == want
