"""Live forms, stopped half-way and started again, return what the batch job returns for the rows in time."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_folders import data_root
from tidemark.sources.tables import SCHEMAS, read_table, table_path
from tidemark.streaming.closing import closed_until, start_closing, with_event_seconds
from tidemark.streaming.forms import CLOSING_FORMS

ARRIVAL = {"user_behavior": "recv_ts", "web_log": "log_offset", "oil_lines": "line_no", "sensor_lines": "line_no", "customer_msgs": "msg_offset",
           "app_marketing": "ts_ms"}


def rows(df):
    """Sums of decimals depend on their order in the last digits."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name", sorted(CLOSING_FORMS))
def test_equals_the_batch_job_after_a_restart(spark, scratch_dir, name):
    form, source = CLOSING_FORMS[name], os.path.join(data_root(), "sf0.001")
    data, out, checkpoint = (os.path.join(scratch_dir, d) for d in ("data", "out", "checkpoint"))
    for table in form.tables:
        read_table(spark, source, table).write.parquet(table_path(data, table))
    for part in range(3):  # three batches in the order of arrival, the last one after a restart
        for feed in form.feeds:
            feed_rows, order = read_table(spark, source, feed), ARRIVAL.get(feed, "seq")
            numbered = feed_rows.withColumn("_n", F.ntile(3).over(Window.orderBy(order, *feed_rows.columns)))
            numbered.where(F.col("_n") == part + 1).drop("_n").coalesce(1).write.mode("append").parquet(table_path(data, feed))
        if part:
            start_closing(spark, data, form, out, checkpoint, available_now=True, max_files_per_trigger=1).awaitTermination(600)

    in_time = os.path.join(scratch_dir, "in_time")
    for table in form.tables:
        read_table(spark, source, table).write.parquet(table_path(in_time, table))
    for feed in form.feeds:
        late = os.path.join(out, "_late", feed)
        kept = with_event_seconds(feed, read_table(spark, source, feed)).drop("_at")
        if os.path.exists(late):
            kept = kept.exceptAll(spark.read.schema(SCHEMAS[feed]).parquet(late))
        kept.write.parquet(table_path(in_time, feed))
    _, closed = closed_until(spark, checkpoint, 2)
    want = form.results(spark, in_time, None, closed)
    got = spark.read.parquet(out).select(*want.columns)
    assert want.count() > 0
    assert rows(got) == rows(want)
    assert len(os.listdir(os.path.join(checkpoint, "open"))) <= 3
