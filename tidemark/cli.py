"""Run one job as its own entry point and write its result exactly once.

    python -m tidemark.cli JOB --data DIR --out DIR [--set NAME=VALUE ...]
    python -m tidemark.cli JOB --stream --data DIR --out DIR [--available-now]

Batch runs write ``OUT/JOB`` as Parquet through Spark's file committer: task
files become visible only when the whole write commits, so a run stopped
part-way leaves nothing behind that a reader would count. A ``_job`` run
record written after the commit names the job and its parameters; running
the same job with the same parameters again skips it, and any other run
replaces the output whole. Either way every row is written once.

Jobs with routed rows write each route to its own folder (``status=paid``,
``status=timeout``, ``route=warn`` ...) through ``partitionBy``.

``--stream`` runs the live form of the jobs that have one, reading the feed
folder as it grows and keeping progress in ``OUT/_checkpoints/JOB``; after a
stop it resumes from there without loss or duplicates.
"""

from __future__ import annotations

import argparse
import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidemark.plans import behavior, clicks, corpus, customers, feeds, logins, marketing, oil, orders, reports, sensors, weblog
from tidemark.session import get_session
from tidemark.streaming.closing import start_closing
from tidemark.streaming.forms import CLOSING_FORMS
from tidemark.streaming.merging import latest_profiles, profile_histories, start_merging

PLAN_MODULES = (behavior, clicks, marketing, sensors, weblog, logins, orders, customers, oil, corpus, reports, feeds)

# Jobs whose rows are routed: the column whose values name the output folders.
ROUTED_BY = {
    "order_timeout": "status",
    "order_funnel": "status",
    "order_status": "status",
    "payment_reconcile": "status",
    "click_blacklist": "route",
    "click_quota": "route",
    "temperature_route": "route",
    "sensor_tag_route": "tag",
    "sensor_ingest": "status",
    "access_log_ingest": "rejected",
    "customer_json_ingest": "status",
    "user_parity_partition": "bucket",
    "sensor_health_comap": "status",
}


# Jobs whose result is a file export rather than a table: the format they write.
EXPORT_FORMAT = {
    "hourly_views_csv_export": "csv",
    "readings_text_export": "text",
    "message_time_archive": "text",
}

def _live_parsers() -> dict:
    from tidemark.sources.ingest import parse_access_log, parse_sensor_lines

    return {
        "sensor_ingest": ("sensor_lines", parse_sensor_lines,
                          ["line_no", "sensor_id", "ts_s", "temperature", "status"]),
        "access_log_ingest": ("web_log", parse_access_log,
                              ["log_offset", "ip", "user_name", "event_time", "method", "url", "rejected"]),
        "customer_json_ingest": ("customer_msgs", customers.parse_customer_messages,
                                 ["msg_offset", "msg_ts", "status", "cust_id", "cust_key"]),
    }


# Line and message parsers run live as they are: (feed, parser, output columns); rows land in the
# folders of their status, so typed rows and rejects are separate outputs.
LIVE_PARSERS = _live_parsers()

# Keyed customer tables that live batches are merged into.
MERGED_TABLES = {"customer_profile_upsert": latest_profiles, "customer_history": profile_histories}

# Jobs with a live (streaming) form.
LIVE_JOBS = ("hot_items", "click_blacklist", "click_quota", "order_timeout",
             "temperature_jump_alert", "temperature_rise_alert", "mean_deviation_alert", "login_fail_pairs",
             "login_fail_consecutive", "login_fail_burst", "order_events_exactly_once", "message_time_archive",
             "customer_topic_forward", *LIVE_PARSERS, *CLOSING_FORMS, *MERGED_TABLES)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job of the plan modules: public functions taking ``(spark, data_dir, ...)``."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for mod in PLAN_MODULES:
        for name in _public_jobs(mod):
            found[name] = getattr(mod, name)
    return found


def _public_jobs(mod) -> list[str]:
    """Public functions defined in ``mod`` whose first parameters are ``(spark, data_dir)``."""
    import inspect

    return [name for name, fn in inspect.getmembers(mod, inspect.isfunction)
            if fn.__module__ == mod.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]]


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def _committed_record(spark: SparkSession, target: str) -> dict | None:
    """The run record stored beside a committed output, or None."""
    try:
        rows = spark.read.text(os.path.join(target, "_job")).collect()
    except AnalysisException:
        return None
    return json.loads(rows[0][0]) if rows else None


def _input_state(spark: SparkSession, data_dir: str) -> dict:
    """What identifies the content of the feeds: number, bytes, names and times of their files (not read)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(data_dir)
                  .select("path", "length", "modificationTime"))
    row = files.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"),
                    F.expr("bit_xor(xxhash64(path, length, modificationTime))").alias("digest")).first()
    return row.asDict()


def run_batch(spark: SparkSession, job: str, data_dir: str, out_dir: str, params: dict) -> str:
    """Write one job's result to ``out_dir/job``; skip when the same run over the same input files already committed.

    The run record goes to ``_job`` inside the output (readers skip folders
    starting with ``_``) only after the data committed.
    """
    target = os.path.join(out_dir, job)
    record = {"job": job, "data": data_dir, "params": params, "input": _input_state(spark, data_dir)}
    if _committed_record(spark, target) == record:
        return "skipped"
    df = jobs()[job](spark, data_dir, **params)
    fmt = EXPORT_FORMAT.get(job, "parquet")
    if job == "message_time_archive":
        df = df.select(F.col("payload").alias("value"), "dt", "hour", "minute").where(F.col("value").isNotNull())
    writer = df.write.mode("overwrite").format(fmt)
    if job in ROUTED_BY:
        writer = writer.partitionBy(ROUTED_BY[job])
    if job == "message_time_archive":
        writer = writer.partitionBy("dt", "hour", "minute")
    if fmt == "csv":
        writer = writer.option("header", "false").option("quoteAll", "false")
    writer.save(target)
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string") \
         .coalesce(1).write.mode("overwrite").text(os.path.join(target, "_job"))
    return "written"


def start_stream(spark: SparkSession, job: str, data_dir: str, out_dir: str, available_now: bool = False):
    """Start the live form of ``job`` over the feed folder ``data_dir``; returns the streaming query."""
    from tidemark.sinks.files import start_text_archive
    from tidemark.sources.tables import read_feed_stream
    from tidemark.streaming.runners import start_topic_forward

    checkpoint = os.path.join(out_dir, "_checkpoints", job)
    target = os.path.join(out_dir, job)
    if job in CLOSING_FORMS:
        return start_closing(spark, data_dir, CLOSING_FORMS[job], target, checkpoint, available_now=available_now)
    if job == "order_timeout":
        from tidemark.streaming.sequences import order_timeouts

        matched = order_timeouts(read_feed_stream(spark, data_dir, "order_events"))
        writer = (matched.writeStream.format("parquet").outputMode("append").partitionBy("status")
                         .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(target)
    if job in LIVE_PARSERS:
        feed, parse, cols = LIVE_PARSERS[job]
        parsed = parse(read_feed_stream(spark, data_dir, feed)).select(*cols)
        writer = (parsed.writeStream.format("parquet").outputMode("append").partitionBy(ROUTED_BY[job])
                        .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(target)
    if job in ("click_blacklist", "click_quota"):
        from tidemark.streaming.caps import click_caps, click_quota_live

        feed = read_feed_stream(spark, data_dir, "ad_clicks")
        routed = click_caps(feed) if job == "click_blacklist" else click_quota_live(feed)
        writer = (routed.writeStream.format("parquet").outputMode("append").partitionBy("route")
                        .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(target)
    if job in ("temperature_jump_alert", "temperature_rise_alert", "mean_deviation_alert", "login_fail_pairs",
               "login_fail_consecutive", "login_fail_burst"):
        from tidemark.sources.ingest import parse_sensor_lines
        from tidemark.streaming.ordered import (consecutive_failures_live, failure_pairs_live, jump_alerts_live,
                                                mean_deviation_live, rise_alerts_live)

        if not job.startswith("login"):
            readings = parse_sensor_lines(read_feed_stream(spark, data_dir, "sensor_lines")) \
                .where(F.col("status") == "ok").select("sensor_id", "ts_s", "line_no", "temperature")
            detect = {"temperature_jump_alert": jump_alerts_live, "temperature_rise_alert": rise_alerts_live}
            alerts = detect.get(job, mean_deviation_live)(readings)
        else:
            from tidemark.streaming.sequences import failure_bursts_live

            logins = read_feed_stream(spark, data_dir, "login_events").select("user_id", "event_type", "ts_s", "seq")
            detect = {"login_fail_pairs": failure_pairs_live, "login_fail_consecutive": consecutive_failures_live,
                      "login_fail_burst": failure_bursts_live}[job]
            alerts = detect(logins)
        writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(target)
    if job == "hot_items":
        from tidemark.streaming.runners import start_hot_items

        views = read_feed_stream(spark, data_dir, "user_behavior").where(F.col("behavior") == "pv") \
            .withColumn("event_time", F.timestamp_seconds("ts_s"))
        return start_hot_items(views, target, checkpoint, available_now=available_now)
    if job == "order_events_exactly_once":
        from tidemark.streaming.runners import start_exactly_once_delivery

        events = read_feed_stream(spark, data_dir, "order_events").select(
            "seq", "order_id", "event_type", "tx_id", "ts_s")
        return start_exactly_once_delivery(events, target, checkpoint, "seq", available_now=available_now)
    msgs = read_feed_stream(spark, data_dir, "customer_msgs")
    if job in MERGED_TABLES:
        profiles = customers.profile_messages(customers.parse_customer_messages(msgs))
        return start_merging(profiles, target, checkpoint, "cust_id", MERGED_TABLES[job], available_now=available_now)
    if job == "message_time_archive":
        return start_text_archive(msgs, target, checkpoint, "payload", "msg_ts", available_now=available_now)
    if job == "customer_topic_forward":
        valid = customers.parse_customer_messages(msgs).where(F.col("status") == "ok")
        records = valid.select("msg_offset", F.col("cust_id").alias("key"), F.col("payload").alias("value"))
        return start_topic_forward(records, target, checkpoint, available_now=available_now)
    raise ValueError(f"{job} has no live form; live jobs: {', '.join(LIVE_JOBS)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the jobs (live ones marked) and stop")
    parser.add_argument("--data", help="folder of feed tables, one <feed>.parquet each")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--stream", action="store_true", help="run the live form")
    parser.add_argument("--available-now", action="store_true", help="live form: process what is there, then stop")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs()):
            print(name + ("  (live)" if name in LIVE_JOBS else ""))
        return
    if not (args.job and args.data and args.out):
        parser.error("a job, --data and --out are needed")

    params = {}
    for item in args.set:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = get_session(f"tidemark-{args.job}")
    if args.stream:
        q = start_stream(spark, args.job, args.data, args.out, args.available_now)
        q.awaitTermination()
    else:
        print(run_batch(spark, args.job, args.data, args.out, params))


if __name__ == "__main__":
    main()
