"""Sources, sinks and lookups: tuple text, rule snapshots, rolling archives, concurrent lookups, streams."""

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_folders import data_root
from oracle import duck_for
from tidemark.operators.lookup import async_lookup
from tidemark.plans import customers
from tidemark.sinks.files import rolling_parts, start_text_archive, write_text_archive
from tidemark.sources.ingest import parse_tuple_text
from tidemark.sources.snapshots import read_rules_file, rule_map_snapshots
from tidemark.sources.tables import read_stream, read_table
from tidemark.streaming.runners import start_table_poll, start_window_counts


def test_tuple_text_keeps_quotes_and_drops_trailing_empty_fields(spark):
    # Tuple lines made up for the test, odd ones included.
    lines = spark.createDataFrame(
        [(1, "(1,'a',\"b\")"), (2, "((2,x,y,z))"), (3, "(3,a,)"), (4, "(4,,c)"), (5, ""), (6, None), (7, "5,6,7,,")],
        "line_no long, line string")
    got = {r["line_no"]: (r["rejected"], r["f1"], r["f2"], r["f3"])
           for r in parse_tuple_text(lines).collect()}
    assert got == {
        1: (False, "1", "'a'", '"b"'),
        2: (False, "2", "x", "y"),
        3: (True, None, None, None),
        4: (False, "4", "", "c"),
        5: (True, None, None, None),
        6: (True, None, None, None),
        7: (False, "5", "6", "7"),
    }


def _ts(s):
    """A naive UTC instant, as Spark returns them with a UTC session and process time zone."""
    return dt.datetime.fromisoformat(s)


def _versions(spark, rows):
    return spark.createDataFrame(
        [(k, s, p, _ts(t)) for k, s, p, t in rows],
        "rule_key string, service_type string, priority int, valid_from timestamp")


def _map_at(snapshots, t):
    """The map a reload at ``t`` shares, from the interval rows."""
    out = {}
    for r in snapshots:
        lo, hi = r["loaded_at"], r["replaced_at"]
        if lo <= t and (hi is None or t < hi) and r["rule_key"] is not None:
            out[r["rule_key"]] = (r["source"], r["service_type"])
    return out


def _brute_map(rows, t, fallback):
    """Replay the store: apply every version with valid_from <= t, drop withdrawn keys."""
    store = {}
    for k, s, _, vf in sorted(rows, key=lambda r: r[3]):
        if _ts(vf) <= t:
            store[k] = s
    store = {k: ("store", s) for k, s in store.items() if s is not None}
    if not store and fallback:
        return {k: ("fallback", v) for k, v in fallback.items()}
    return store


# Rule versions made up for the test.
RULE_ROWS = [
    ("a", "x", 1, "2025-09-01 00:00:30"),
    ("a", "y", 2, "2025-09-01 00:00:50"),   # same reload as the row above: only this one is seen
    ("b", "z", 1, "2025-09-01 00:02:00"),
    ("a", None, 1, "2025-09-01 00:03:10"),  # withdrawn
    ("b", None, 1, "2025-09-01 00:05:00"),  # store empty again
    ("c", "w", 3, "2025-09-01 00:08:01"),
    ("c", "w", 3, "2025-09-01 00:08:01"),   # exact copy
]


@pytest.mark.parametrize("fallback", [None, {"f": "file_rule", "g": "other"}])
def test_rule_snapshots_match_replayed_store(spark, fallback):
    start = _ts("2025-09-01 00:00:00")
    snaps = rule_map_snapshots(_versions(spark, RULE_ROWS), 60, F.lit(start).cast("timestamp"), fallback).collect()
    for minute in range(0, 12):
        t = start + dt.timedelta(minutes=minute)
        assert _map_at(snaps, t) == _brute_map(RULE_ROWS, t, fallback), t
    if fallback is None:
        empties = sorted((r["loaded_at"], r["replaced_at"]) for r in snaps if r["source"] == "empty")
        assert [(a.minute, b.minute) for a, b in empties] == [(0, 1), (5, 9)]


def test_rules_file_is_read_as_a_map(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rules.json")
    # A rules file made up for the test.
    with open(path, "w") as f:
        f.write('{\n "tier=gold": "field_team",\n "C001": 7\n}\n')
    assert read_rules_file(spark, path) == {"tier=gold": "field_team", "C001": "7"}


def test_rule_snapshot_job_against_store_replay(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = duck_for(data_dir).execute(
        "SELECT rule_key, service_type, priority, strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S.%f') "
        "FROM rule_versions").fetchall()
    snaps = customers.rule_snapshot(spark, data_dir).collect()
    first = min(r["loaded_at"] for r in snaps)
    for hours in range(0, 24 * 7, 5):
        t = first + dt.timedelta(hours=hours, minutes=hours % 60)
        want = _brute_map(rows, t, None)
        assert _map_at(snaps, t) == want, t


def test_rolling_parts_split_by_size_and_clock(spark):
    rows = [(i, _ts("2025-09-01 10:01:00") + dt.timedelta(seconds=i), "x" * 9) for i in range(30)]
    rows += [(100 + i, _ts("2025-09-01 10:03:00") + dt.timedelta(seconds=2 * i), "y") for i in range(30)]
    df = spark.createDataFrame(rows, "off long, ts timestamp, text string")
    got = {r["off"]: (r["minute"], r["part"])
           for r in rolling_parts(df, "ts", "text", "off", max_part_bytes=100, check_interval_s=20).collect()}
    # minute 01: 10 bytes per row, a new part after every 10 rows
    assert [got[i][1] for i in range(30)] == [0] * 10 + [3] * 10 + [6] * 10
    # minute 03 divides by three: a new part at every 20 s roll check
    assert [got[100 + i][1] for i in range(30)] == [0] * 10 + [1] * 10 + [2] * 10


def test_text_archive_writes_each_message_once(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "odd")
    parted = customers.rolling_file_archive(spark, data_dir, max_part_bytes=4096)
    out = os.path.join(scratch_dir, "archive")
    write_text_archive(parted.where(F.col("payload").isNotNull()), out, "payload")
    files = glob.glob(os.path.join(out, "dt=*", "hour=*", "minute=*", "part-*"))
    lines = [line for f in files for line in open(f, encoding="utf-8").read().splitlines()]
    want = [r[0] for r in duck_for(data_dir).execute("SELECT payload FROM customer_msgs WHERE payload IS NOT NULL")
            .fetchall()]
    assert sorted(lines) == sorted(w for w in want if "\n" not in w)
    n_parts = parted.select("dt", "hour", "minute", "part").distinct().count()
    assert len(files) == n_parts


def test_streaming_text_archive_survives_restart(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    src = os.path.join(scratch_dir, "src")
    msgs = read_table(spark, data_dir, "customer_msgs")
    msgs.where(F.col("msg_offset") % 2 == 0).write.parquet(os.path.join(src, "a"))
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")

    def run_once():
        stream = spark.readStream.schema(msgs.schema).parquet(os.path.join(src, "*"))
        q = start_text_archive(stream, out, cp, "payload", "msg_ts", trigger_s=1)
        q.processAllAvailable()
        q.stop()

    run_once()
    msgs.where(F.col("msg_offset") % 2 == 1).write.parquet(os.path.join(src, "b"))
    run_once()
    run_once()
    got = spark.read.text(out).count()
    assert got == msgs.count()


def test_window_counts_stream_matches_batch(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    src = os.path.join(scratch_dir, "behavior")
    ub = read_table(spark, data_dir, "user_behavior")
    ub.write.parquet(src)
    stream = read_stream(spark, src, "user_behavior").where(F.col("behavior") == "pv") \
        .withColumn("ts", F.timestamp_seconds("ts_s"))
    out, cp = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "cp")
    q = start_window_counts(stream, ["item_id"], "ts", "1 hour", None, "1 hour", out, cp, available_now=True)
    q.awaitTermination(300)
    got = spark.read.parquet(out)
    want = (ub.where(F.col("behavior") == "pv").withColumn("ts", F.timestamp_seconds("ts_s"))
              .groupBy(F.window("ts", "1 hour").alias("w"), "item_id").count())
    # windows still open at the end of the stream (within the lateness of the last row) are not written yet
    last_end = got.agg(F.max("window_end")).first()[0]
    closed = want.where(F.col("w.end") <= F.lit(last_end)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item_id", "count")
    assert got.count() > 0
    assert got.exceptAll(closed).count() == 0 and closed.exceptAll(got).count() == 0


def test_table_poll_writes_whole_snapshots(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    out, cp = os.path.join(scratch_dir, "snaps"), os.path.join(scratch_dir, "cp")
    q = start_table_poll(spark, lambda: customers.customer_profile_upsert(spark, data_dir), out, cp, interval_s=1)
    deadline = time.time() + 60
    while time.time() < deadline and len(glob.glob(os.path.join(out, "snapshot_id=*", "_SUCCESS"))) < 2:
        time.sleep(0.5)
    q.stop()
    snaps = spark.read.parquet(out)
    n = customers.customer_profile_upsert(spark, data_dir).count()
    per = {r["snapshot_id"]: r["count"] for r in snaps.groupBy("snapshot_id").count().collect()}
    assert len(per) >= 2 and set(per.values()) == {n}


def test_async_lookup_drops_timeouts_and_keeps_the_rest(spark):
    df = spark.range(0, 200, numPartitions=4).withColumn("k", F.col("id").cast("string"))

    def client():
        def call(k):
            n = int(k)
            if n % 50 == 7:
                time.sleep(3)     # slower than the timeout: emits nothing
            if n % 50 == 9:
                raise RuntimeError("lookup failed")
            return f"v{n}"
        return call

    got = async_lookup(df, "k", client, "v", T.StringType(), max_in_flight=10, timeout_s=1.0).collect()
    want = {i for i in range(200) if i % 50 not in (7, 9)}
    assert {r["id"] for r in got} == want
    assert all(r["v"] == f"v{r['id']}" for r in got)


def test_async_lookup_fails_when_no_call_returns(spark):
    keys = spark.range(0, 60, numPartitions=1).withColumn("k", F.col("id").cast("string"))
    stuck = async_lookup(keys, "k", lambda: lambda k: time.sleep(10_000), "v", T.StringType(), max_in_flight=2, timeout_s=0.2, stalled_s=0.5)
    with pytest.raises(Exception, match="have not returned"):
        stuck.collect()


def test_live_order_timeouts_match_the_batch_job(spark, scratch_dir):
    from tidemark.plans import orders
    from tidemark.streaming.sequences import order_timeouts

    data_dir = os.path.join(data_root(), "sf0.01")
    events = read_table(spark, data_dir, "order_events")
    src = os.path.join(scratch_dir, "orders")
    # Arrival order is seq: write the feed in seq ranges, one file per range, oldest first.
    bounds = events.selectExpr("min(seq)", "max(seq)").first()
    step = (bounds[1] - bounds[0]) // 12 + 1
    for i in range(12):
        lo = bounds[0] + i * step
        events.where((F.col("seq") >= lo) & (F.col("seq") < lo + step)).coalesce(1) \
              .write.parquet(os.path.join(src, f"batch={i:02d}"))
    stream = spark.readStream.schema(events.schema).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(src)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = (order_timeouts(stream, 900, "2 hours").writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", cp).trigger(availableNow=True).start(out))
    q.awaitTermination(600)
    watermark = q.lastProgress["eventTime"].get("watermark")
    got = spark.read.parquet(out)
    want = orders.order_timeout(spark, data_dir)
    # Every decided create matches the batch job exactly, and each appears once.
    assert got.count() == got.select("create_seq").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    wm_s = int(dt.datetime.fromisoformat(watermark.replace("Z", "+00:00")).timestamp())
    due = want.where(F.col("create_ts") + 900 <= wm_s - 3600)
    assert due.count() > 0
    assert due.select("create_seq").exceptAll(got.select("create_seq")).count() == 0


def test_exactly_once_delivery_skips_replayed_batches(spark, scratch_dir):
    from tidemark.streaming.runners import deliver_batch, start_exactly_once_delivery

    data_dir = os.path.join(data_root(), "sf0.001")
    events = read_table(spark, data_dir, "order_events").select("seq", "order_id", "event_type", "tx_id", "ts_s")
    path = os.path.join(scratch_dir, "target")
    assert deliver_batch(events, 0, path, "seq")
    # A replay of batch 0 (as after a crash before the checkpoint commit) adds nothing.
    assert not deliver_batch(events, 0, path, "seq")
    assert spark.read.parquet(path).drop("batch_id").exceptAll(events).count() == 0
    assert spark.read.parquet(path).count() == events.count()

    src = os.path.join(scratch_dir, "src")
    events.where(F.col("seq") % 2 == 0).write.parquet(os.path.join(src, "a"))
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")

    def run_once():
        stream = spark.readStream.schema(events.schema).option("recursiveFileLookup", "true").parquet(src)
        start_exactly_once_delivery(stream, out, cp, "seq", available_now=True).awaitTermination(300)

    run_once()
    events.where(F.col("seq") % 2 == 1).write.parquet(os.path.join(src, "b"))
    run_once()
    run_once()
    got = spark.read.parquet(out).drop("batch_id")
    assert got.count() == events.count()
    assert got.exceptAll(events).count() == 0


def test_live_hot_items_match_the_batch_ranking(spark, scratch_dir):
    from tidemark.plans import behavior
    from tidemark.streaming.runners import start_hot_items

    data_dir = os.path.join(data_root(), "sf0.001")
    ub = read_table(spark, data_dir, "user_behavior")
    src = os.path.join(scratch_dir, "ub")
    # Arrival order is recv_ts: one file per day of arrival, oldest first.
    days = sorted(r[0] for r in ub.select(F.to_date("recv_ts").alias("d")).distinct().collect())
    for i, d in enumerate(days):
        ub.where(F.to_date("recv_ts") == F.lit(d)).coalesce(1).write.parquet(os.path.join(src, f"part={i:02d}"))
    stream = (spark.readStream.schema(ub.schema).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src)
              .where(F.col("behavior") == "pv").withColumn("event_time", F.timestamp_seconds("ts_s")))
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = start_hot_items(stream, out, cp, lateness="1 day", available_now=True)
    q.awaitTermination(600)
    got = spark.read.parquet(out).drop("batch_id")
    want = behavior.hot_items(spark, data_dir)
    assert got.count() > 0
    # Each window is ranked once, and matches the batch ranking of that window.
    assert got.groupBy("window_end", "rank").count().where("count > 1").count() == 0
    closed = want.join(got.select("window_end").distinct(), "window_end")
    assert got.select(*want.columns).exceptAll(closed).count() == 0
    assert closed.exceptAll(got.select(*want.columns)).count() == 0


def test_late_rows_correct_the_live_hot_items(spark, scratch_dir):
    from tidemark.plans import behavior
    from tidemark.streaming.runners import latest_hot_items, start_hot_items

    data_dir = os.path.join(data_root(), "sf0.001")
    views = behavior.page_view_events(spark, data_dir)
    src, out, cp = (os.path.join(scratch_dir, name) for name in ("views", "out", "cp"))

    def run(part, rows):
        rows.coalesce(1).write.parquet(os.path.join(src, f"part={part}"))
        stream = spark.readStream.schema(views.schema).option("recursiveFileLookup", "true").parquet(src)
        start_hot_items(stream, out, cp, available_now=True).awaitTermination(300)

    # The second run resumes from the checkpoint and brings all rows that took a minute or more to arrive.
    middle = views.approxQuantile("ts_s", [0.5], 0.0)[0]
    first = (F.col("ts_s") < middle) & (F.unix_timestamp("recv_ts") - F.col("ts_s") < 60)
    run(0, views.where(first))
    run(1, views.where(~first))

    closed = views.agg(F.max("event_time") - F.expr("interval 1 minute")).first()[0]
    want = behavior.hot_items(spark, data_dir).where(F.col("window_end") <= F.lit(closed))
    got = latest_hot_items(spark, out).select(*want.columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    behind = views.where(first).agg(F.max("ts_s")).first()[0] - 60
    late, expected = spark.read.parquet(os.path.join(out, "_late")), views.where(~first & (F.col("ts_s") < behind))
    assert late.count() == expected.count() > 0
    assert late.select(*views.columns).exceptAll(expected).count() == 0


def test_live_click_caps_match_the_batch_routes(spark, scratch_dir):
    from tidemark.plans import clicks
    from tidemark.streaming.caps import click_caps

    data_dir = os.path.join(data_root(), "sf0.01")
    feed = read_table(spark, data_dir, "ad_clicks")
    src = os.path.join(scratch_dir, "clicks")
    # Arrival order is seq: one file per seq range, oldest first.
    lo, hi = feed.selectExpr("min(seq)", "max(seq)").first()
    step = (hi - lo) // 10 + 1
    for i in range(10):
        feed.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step)).coalesce(1) \
            .write.parquet(os.path.join(src, f"part={i:02d}"))
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(src)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = (click_caps(stream, cap=100, lateness="2 hours").writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", cp).trigger(availableNow=True).start(out))
    q.awaitTermination(600)
    wm = q.lastProgress["eventTime"]["watermark"]
    wm_s = int(dt.datetime.fromisoformat(wm.replace("Z", "+00:00")).timestamp())
    got = spark.read.parquet(out)
    want = clicks.click_blacklist(spark, data_dir)
    assert got.count() == got.select("seq").distinct().count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    due = feed.where(F.col("ts_s") < wm_s).select("seq")
    assert due.count() > 0
    assert due.exceptAll(got.select("seq")).count() == 0
    assert got.where(F.col("route") == "warn").count() > 0


def _arrival_stream(spark, feed, order_col, src, parts=10):
    """Write ``feed`` as ``parts`` files in ``order_col`` ranges and read them back as a stream, one file per batch."""
    lo, hi = feed.selectExpr(f"min({order_col})", f"max({order_col})").first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        feed.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step)).coalesce(1) \
            .write.parquet(os.path.join(src, f"part={i:02d}"))
    return spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", "1") \
        .option("recursiveFileLookup", "true").parquet(src)


def _run_available(df, scratch_dir):
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    q = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", cp) \
        .trigger(availableNow=True).start(out)
    q.awaitTermination(600)
    wm = q.lastProgress["eventTime"]["watermark"]
    return out, int(dt.datetime.fromisoformat(wm.replace("Z", "+00:00")).timestamp())


def test_live_jump_alerts_match_the_batch_job(spark, scratch_dir):
    from tidemark.plans import sensors
    from tidemark.streaming.ordered import jump_alerts_live

    data_dir = os.path.join(data_root(), "sf0.01")
    readings = sensors.sensor_readings(spark, data_dir).select("sensor_id", "ts_s", "line_no", "temperature")
    stream = _arrival_stream(spark, readings, "line_no", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(jump_alerts_live(stream, lateness="30 minutes"), scratch_dir)
    got = spark.read.parquet(out)
    want = sensors.temperature_jump_alert(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.where(F.col("ts_s") < wm_s).exceptAll(got.select(*want.columns)).count() == 0


def test_live_failure_pairs_match_the_batch_job(spark, scratch_dir):
    from tidemark.plans import logins
    from tidemark.streaming.ordered import failure_pairs_live

    data_dir = os.path.join(data_root(), "sf0.01")
    events = read_table(spark, data_dir, "login_events").select("user_id", "event_type", "ts_s", "seq")
    stream = _arrival_stream(spark, events, "seq", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(failure_pairs_live(stream, lateness="1 minute"), scratch_dir)
    got = spark.read.parquet(out)
    want = logins.login_fail_pairs(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.where(F.col("second_ts") < wm_s).exceptAll(got.select(*want.columns)).count() == 0


def test_live_rise_alerts_match_the_batch_job(spark, scratch_dir):
    from tidemark.plans import sensors
    from tidemark.streaming.ordered import rise_alerts_live

    data_dir = os.path.join(data_root(), "sf0.01")
    readings = sensors.sensor_readings(spark, data_dir).select("sensor_id", "ts_s", "line_no", "temperature")
    stream = _arrival_stream(spark, readings, "line_no", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(rise_alerts_live(stream, lateness="30 minutes"), scratch_dir)
    got = spark.read.parquet(out)
    want = sensors.temperature_rise_alert(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.where(F.col("alert_ts") < wm_s).exceptAll(got.select(*want.columns)).count() == 0


def test_live_consecutive_failures_match_the_batch_job(spark, scratch_dir):
    from tidemark.plans import logins
    from tidemark.streaming.ordered import consecutive_failures_live

    data_dir = os.path.join(data_root(), "sf0.01")
    events = read_table(spark, data_dir, "login_events").select("user_id", "event_type", "ts_s", "seq")
    stream = _arrival_stream(spark, events, "seq", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(consecutive_failures_live(stream, lateness="1 minute"), scratch_dir)
    got = spark.read.parquet(out)
    want = logins.login_fail_consecutive(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.where(F.col("last_ts") < wm_s).exceptAll(got.select(*want.columns)).count() == 0


def test_live_failure_bursts_match_the_batch_job(spark, scratch_dir):
    from tidemark.plans import logins
    from tidemark.streaming.sequences import failure_bursts_live

    data_dir = os.path.join(data_root(), "sf0.01")
    events = read_table(spark, data_dir, "login_events").select("user_id", "event_type", "ts_s", "seq")
    stream = _arrival_stream(spark, events, "seq", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(failure_bursts_live(stream, lateness="1 minute"), scratch_dir)
    got = spark.read.parquet(out)
    want = logins.login_fail_burst(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.where(F.col("period_start") + 5 < wm_s).exceptAll(got.select(*want.columns)).count() == 0


def test_live_mean_deviation_matches_the_batch_job(spark, scratch_dir):
    from tidemark.plans import sensors
    from tidemark.streaming.ordered import mean_deviation_live

    data_dir = os.path.join(data_root(), "sf0.01")
    readings = sensors.sensor_readings(spark, data_dir).select("sensor_id", "ts_s", "line_no", "temperature")
    stream = _arrival_stream(spark, readings, "line_no", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(mean_deviation_live(stream, lateness="30 minutes"), scratch_dir)
    # Sums are added in a different order than the batch job's bucketed totals: compare means rounded.
    def rounded(df):
        return df.select("line_no", "sensor_id", "ts_s", "label", F.round("prior_mean", 6).alias("m"))

    got = rounded(spark.read.parquet(out))
    want = rounded(sensors.mean_deviation_alert(spark, data_dir))
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.where(F.col("ts_s") < wm_s).exceptAll(got).count() == 0


def test_live_click_quota_matches_the_batch_job(spark, scratch_dir):
    from tidemark.plans import clicks
    from tidemark.streaming.caps import click_quota_live

    data_dir = os.path.join(data_root(), "sf0.01")
    feed = read_table(spark, data_dir, "ad_clicks").select("user_id", "ts_s", "seq")
    stream = _arrival_stream(spark, feed, "seq", os.path.join(scratch_dir, "src"))
    out, wm_s = _run_available(click_quota_live(stream, lateness="2 hours"), scratch_dir)
    got = spark.read.parquet(out)
    want = clicks.click_quota(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0
    due = feed.where(F.col("ts_s") < wm_s).select("seq")
    assert due.exceptAll(got.select("seq")).count() == 0
