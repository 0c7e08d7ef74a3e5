"""Jobs run as their own entry points: committed outputs, routed folders, restarts without duplicates."""

import os

from pyspark.sql import functions as F

from table_folders import data_root
from tidemark import cli
from tidemark.plans import customers, orders


def test_every_job_is_reachable():
    names = cli.jobs()
    for job in ("hot_items", "order_timeout", "click_blacklist", "rule_enrich", "word_count", "rolling_file_archive"):
        assert job in names
    assert set(cli.ROUTED_BY) <= set(names)


def test_batch_run_routes_commits_and_skips_a_repeat(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    assert cli.run_batch(spark, "order_timeout", data_dir, scratch_dir, {}) == "written"
    target = os.path.join(scratch_dir, "order_timeout")
    assert {d for d in os.listdir(target) if d.startswith("status=")} == {"status=paid", "status=timeout"}
    want = orders.order_timeout(spark, data_dir)
    got = spark.read.parquet(target)
    assert got.count() == want.count()
    assert sorted(got.groupBy("status").count().collect()) == sorted(want.groupBy("status").count().collect())
    assert cli.run_batch(spark, "order_timeout", data_dir, scratch_dir, {}) == "skipped"
    assert cli.run_batch(spark, "order_timeout", data_dir, scratch_dir, {"limit_s": 600}) == "written"
    assert spark.read.parquet(target).count() == orders.order_timeout(spark, data_dir, limit_s=600).count()


def test_live_forward_resumes_without_duplicates(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    for _ in range(2):
        q = cli.start_stream(spark, "customer_topic_forward", data_dir, scratch_dir, available_now=True)
        q.awaitTermination(300)
    got = spark.read.json(os.path.join(scratch_dir, "customer_topic_forward"))
    want = customers.customer_topic_forward(spark, data_dir)
    assert got.count() == want.count()
    assert got.select("value").exceptAll(want.select("value")).count() == 0
    assert got.select("msg_offset", "key", "value").exceptAll(want).count() == 0


def test_live_archive_writes_minute_folders(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    for _ in range(2):
        q = cli.start_stream(spark, "message_time_archive", data_dir, scratch_dir, available_now=True)
        q.awaitTermination(300)
    out = spark.read.text(os.path.join(scratch_dir, "message_time_archive"))
    want = customers.message_time_archive(spark, data_dir).where(F.col("payload").isNotNull())
    assert out.count() == want.count()
    assert set(out.columns) == {"value", "dt", "hour", "minute"}


def test_live_order_timeout_routes_paid_and_timeouts(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    q = cli.start_stream(spark, "order_timeout", data_dir, scratch_dir, available_now=True)
    q.awaitTermination(300)
    target = os.path.join(scratch_dir, "order_timeout")
    got = spark.read.parquet(target)
    want = orders.order_timeout(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_live_click_blacklist_routes_into_folders(spark, scratch_dir):
    from tidemark.plans import clicks

    data_dir = os.path.join(data_root(), "sf0.001")
    q = cli.start_stream(spark, "click_blacklist", data_dir, scratch_dir, available_now=True)
    q.awaitTermination(300)
    got = spark.read.parquet(os.path.join(scratch_dir, "click_blacklist"))
    want = clicks.click_blacklist(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_every_live_job_starts(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "sf0.001")
    for job in cli.LIVE_JOBS:
        q = cli.start_stream(spark, job, data_dir, os.path.join(scratch_dir, job), available_now=True)
        q.awaitTermination(300)
        assert q.exception() is None, job


def test_exports_write_csv_and_text(spark, scratch_dir):
    from tidemark.plans import behavior, sensors

    data_dir = os.path.join(data_root(), "sf0.001")
    cli.run_batch(spark, "hourly_views_csv_export", data_dir, scratch_dir, {})
    cli.run_batch(spark, "readings_text_export", data_dir, scratch_dir, {})
    csv = spark.read.schema("window_start string, pv long").csv(os.path.join(scratch_dir, "hourly_views_csv_export"))
    assert csv.exceptAll(behavior.hourly_views_csv_export(spark, data_dir)).count() == 0
    assert csv.count() == behavior.hourly_views_csv_export(spark, data_dir).count()
    text = spark.read.text(os.path.join(scratch_dir, "readings_text_export"))
    assert text.exceptAll(sensors.readings_text_export(spark, data_dir).withColumnRenamed("line", "value")).count() == 0


def test_live_parsers_match_the_batch_ingest(spark, scratch_dir):
    from tidemark.plans import sensors, weblog

    data_dir = os.path.join(data_root(), "odd")
    for job, batch in (("sensor_ingest", sensors.sensor_ingest), ("access_log_ingest", weblog.access_log_ingest),
                       ("customer_json_ingest", customers.customer_json_ingest)):
        q = cli.start_stream(spark, job, data_dir, scratch_dir, available_now=True)
        q.awaitTermination(300)
        got = spark.read.parquet(os.path.join(scratch_dir, job))
        want = batch(spark, data_dir)
        assert got.count() == want.count(), job
        assert got.select(*want.columns).exceptAll(want).count() == 0, job


def test_live_page_views_match_closed_hours(spark, scratch_dir):
    from tidemark.plans import behavior

    data_dir = os.path.join(data_root(), "sf0.001")
    q = cli.start_stream(spark, "page_views", data_dir, scratch_dir, available_now=True)
    q.awaitTermination(300)
    got = spark.read.parquet(os.path.join(scratch_dir, "page_views")).withColumnRenamed("count", "pv")
    want = behavior.page_views(spark, data_dir)
    assert got.count() > 0
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_live_minute_method_counts_match_closed_minutes(spark, scratch_dir):
    from tidemark.plans import weblog

    data_dir = os.path.join(data_root(), "sf0.001")
    q = cli.start_stream(spark, "minute_method_counts", data_dir, scratch_dir, available_now=True)
    q.awaitTermination(300)
    got = spark.read.parquet(os.path.join(scratch_dir, "minute_method_counts")).select(
        "method", F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end_text"),
        F.col("count").alias("cnt"))
    want = weblog.minute_method_counts(spark, data_dir)
    assert got.count() > 0
    assert got.exceptAll(want).count() == 0


def test_list_names_every_job_and_marks_live_ones(capsys):
    cli.main(["--list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.jobs())
    assert sum(line.endswith("(live)") for line in lines) == len(cli.LIVE_JOBS)
