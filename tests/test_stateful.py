"""Stateful jobs without a SQL statement, checked against row-by-row simulations.

Each simulation applies the rule literally, one row at a time per key, the
way a stream processor would; the Spark jobs split keys into runs and
buckets instead, so agreement checks the splitting.
"""

import math
import os
import random
from collections import defaultdict

import pytest

from table_folders import data_root
from oracle import duck_for
from tidemark.operators.monitoring import rise_alerts
from tidemark.plans import behavior, clicks, logins, sensors

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _readings(data_dir):
    con = duck_for(data_dir)
    return con.execute(f"SELECT line_no, sensor_id, ts_s, temperature FROM {sensors.READINGS_SQL}").fetchall()


def simulate_quota(rows, quota=10, expiry=10):
    """rows: (seq, user_id, ts_s). Returns {seq: (route, prior)}."""
    out, state = {}, {}
    for seq, user, t in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        c, a = state.get(user, (0, None))
        if c > 0 and t >= a + expiry:
            c = 0
        if c < quota:
            out[seq] = ("pass", c)
            state[user] = (c + 1, t)
        else:
            out[seq] = ("drop", c)
            state[user] = (c, a)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_click_quota_matches_simulation(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck_for(data_dir)
    want = simulate_quota(con.execute("SELECT seq, user_id, ts_s FROM ad_clicks").fetchall())
    got = {r["seq"]: (r["route"], r["prior_count"]) for r in clicks.click_quota(spark, data_dir).collect()}
    assert got == want


def simulate_rise(readings, hold=10):
    by = defaultdict(list)
    for line_no, sid, t, v in readings:
        by[sid].append((t, line_no, v))
    alerts = []
    for sid, rows in by.items():
        rows.sort()
        prev, deadline, start = None, None, None
        for t, _, v in rows:
            if deadline is not None and deadline <= t:
                alerts.append((sid, start, deadline))
                deadline = None
            if prev is not None:
                if v > prev and deadline is None:
                    deadline, start = t + hold, t
                elif v < prev:
                    deadline = None
            prev = v
        if deadline is not None:
            alerts.append((sid, start, deadline))
    return sorted(alerts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_temperature_rise_alert_matches_simulation(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = simulate_rise(_readings(data_dir))
    got = sorted(tuple(r) for r in sensors.temperature_rise_alert(spark, data_dir).collect())
    assert got == want


def test_rises_of_close_readings_match_simulation(spark):
    """Made-up readings a few seconds apart over two hours, with equal times and values, one sensor without a name."""
    rng, rows = random.Random(3), []
    for sensor in ("", "busy", "b"):
        t = 3000
        for _ in range(3000 if sensor == "busy" else 200):
            t += rng.choice([0, 1, 2, 3, 5, 9, 10, 11])
            rows.append((len(rows), sensor, t, float(rng.choice([1, 2, 3, 3, 4]) + t // 15)))
    df = spark.createDataFrame([(n, s or None, t, v) for n, s, t, v in rows], "line_no long, sensor_id string, ts_s long, temperature double")
    got = rise_alerts(df, "sensor_id", "ts_s", "line_no", "temperature", sensors.hour_bucket())
    assert sorted((r[0] or "", *r[1:]) for r in got.collect()) == simulate_rise(rows)


def simulate_expiring_sum(readings, every=10, ttl=5):
    by = defaultdict(list)
    for line_no, sid, t, v in readings:
        by[sid].append((t, line_no, v))
    out = {}
    for sid, rows in by.items():
        rows.sort()
        s, w = None, None
        for t, line_no, v in rows:
            if s is not None and t >= w + ttl:
                s = None
            total = (s if s is not None else 0.0) + v
            out[line_no] = total
            if t % every == 0:
                s, w = total, t
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_expiring_sum_matches_simulation(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    want = simulate_expiring_sum(_readings(data_dir))
    got = {r["line_no"]: r["total"] for r in sensors.sensor_expiring_sum(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), (k, got[k], v)


def simulate_burst(events, period=5, minimum=3):
    by = defaultdict(list)
    for user, etype, t, seq in events:
        by[user].append((t, seq, etype))
    out = []
    for user, rows in by.items():
        rows.sort()
        start, n = None, 0
        for t, _, etype in rows:
            if start is not None and t >= start + period:
                if n >= minimum:
                    out.append((user, start, n))
                start, n = None, 0
            if start is None:
                if etype == "fail":
                    start, n = t, 1
            elif etype == "fail":
                n += 1
            elif etype == "success":
                start, n = None, 0
        if start is not None and n >= minimum:
            out.append((user, start, n))
    return sorted(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_fail_burst_matches_simulation(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    con = duck_for(data_dir)
    want = simulate_burst(con.execute("SELECT user_id, event_type, ts_s, seq FROM login_events").fetchall())
    got = sorted(tuple(r) for r in logins.login_fail_burst(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unique_visitors_estimate_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = {r["window_start"]: r["uv"] for r in behavior.unique_visitors(spark, data_dir).collect()}
    est = {r["window_start"]: r["uv_estimate"] for r in behavior.unique_visitors_estimate(spark, data_dir).collect()}
    assert set(exact) == set(est)
    for w, n in exact.items():
        assert abs(est[w] - n) <= 0.05 * n, (w, est[w], n)
