"""Incidents equal a walk through each sensor's alerts in order of time."""

import os
from collections import defaultdict

import pytest

from table_folders import data_root
from tidemark.plans import reports, sensors


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_equal_a_walk_through_the_alerts(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    alerts = defaultdict(list)
    for kind, (job, at) in enumerate([(sensors.temperature_jump_alert, "ts_s"), (sensors.temperature_rise_alert, "alert_ts"),
                                      (sensors.mean_deviation_alert, "ts_s")]):
        for row in job(spark, data_dir).select("sensor_id", at).collect():
            alerts[row[0]].append((int(row[1]), kind))
    want = []
    for sensor, found in alerts.items():
        last = None
        for ts, kind in sorted(found):
            if last is None or ts - last > 1800:
                want.append([sensor, ts, ts, 0, 0, 0])
            want[-1][2] = last = ts
            want[-1][3 + kind] += 1
    got = reports.sensor_incidents(spark, data_dir)
    assert got.columns == ["sensor_id", "started_ts", "ended_ts", "jumps", "rises", "deviations"]
    assert want and sorted(map(list, got.collect())) == sorted(want)


def test_alert_jobs_share_one_shuffle_of_the_readings(spark):
    """Besides it, the lines are read for the two tables of what each hour hands on to the next."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = reports.sensor_incidents(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("FileScan parquet") == 3
