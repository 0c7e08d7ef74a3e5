"""Live forms that run a batch job over the open rows of its feeds and hand on what has closed.

A result row closes at the time from which no later event can change it: a window's end, a
payment's time plus the longest wait for its receipt. Each micro-batch joins the new rows to the rows still open,
runs the batch job over them, and writes the results that closed since the batch before. So the live form
returns what the batch job returns for the rows that came in time, each row once.

The watermark trails the largest event time by a set lateness; with several feeds the slowest one
counts. Rows behind it go to a ``_late`` folder by feed. Open rows are those that results still to close can reach
back to, so what is kept is bounded by time, not by the stream's age.

Every output and every table of open rows belongs to one batch id. A batch that runs again after a stop
replaces its own folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import ingest
from tidemark.sources.tables import SCHEMAS, read_feed_stream, read_table, table_path


@dataclass(frozen=True)
class LiveForm:
    """How a batch job runs live.

    ``closes`` states in SQL when a result row closes, in epoch seconds; it depends on events from ``reach_s`` before that time on.
    ``tables`` are read whole for each batch. ``compact`` drops open rows that the results don't need. ``route`` names the
    column whose values get folders of their own, ``hidden`` the job's columns that aren't handed on.
    """

    job: Callable[[SparkSession, str], DataFrame]
    feeds: tuple[str, ...]
    closes: str
    reach_s: int
    lateness_s: int
    tables: tuple[str, ...] = ()
    compact: Callable[[DataFrame], DataFrame] | None = None
    route: str | None = None
    hidden: tuple[str, ...] = ()

    def results(self, spark: SparkSession, data_dir: str, after: int | None, until: int) -> DataFrame:
        """The job's results over ``data_dir`` that close after the one time and up to the other."""
        closes = F.expr(self.closes)
        closed = closes <= until if after is None else (closes > after) & (closes <= until)
        return self.job(spark, data_dir).where(closed).drop(*self.hidden)


def with_event_seconds(feed: str, rows: DataFrame) -> DataFrame:
    """The feed's columns and ``_at``, its event time in epoch seconds; rows that have none, such as blank lines, are left out."""
    if feed == "web_log":
        timed = ingest.parse_access_log(rows).withColumn("_at", F.unix_seconds("event_time"))
    elif feed == "oil_lines":
        timed = ingest.parse_metric_lines(rows).withColumn("_at", F.unix_seconds("ts"))
    elif feed == "sensor_lines":
        timed = ingest.parse_sensor_lines(rows).withColumn("_at", F.col("ts_s"))
    elif feed == "customer_msgs":
        timed = rows.withColumn("_at", F.unix_seconds("msg_ts"))
    elif feed == "app_marketing":
        timed = rows.withColumn("_at", F.floor(F.col("ts_ms") / 1000))
    else:
        timed = rows.withColumn("_at", F.col("ts_s"))
    return timed.where("_at is not null").select(*SCHEMAS[feed].names, "_at")


def closed_until(spark: SparkSession, checkpoint: str, batch_id: int) -> tuple[dict[str, int], int | None]:
    """After a batch: each feed's largest event time, and the time up to which results have closed."""
    latest, closed = spark.read.parquet(os.path.join(checkpoint, "progress", str(batch_id))).first()
    return latest, closed


def start_closing(spark: SparkSession, data_dir: str, form: LiveForm, path: str, checkpoint: str, available_now: bool = False,
                  max_files_per_trigger: int | None = None):
    """Start ``form`` over the feeds in ``data_dir``; results go to ``path``, late rows to ``path/_late/<feed>``."""
    streams = [with_event_seconds(feed, read_feed_stream(spark, data_dir, feed, max_files_per_trigger))
               .select("_at", F.lit(feed).alias("_feed"), F.struct(*SCHEMAS[feed].names).alias(feed)) for feed in form.feeds]
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    made: dict[int, str] = {}  # tables of open rows by batch, written by this run

    def close(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        latest, before = closed_until(session, checkpoint, batch_id - 1) if batch_id else ({}, None)
        batch = batch.persist()
        times = {r["_feed"]: (r["first"], r["last"]) for r in
                 batch.groupBy("_feed").agg(F.min("_at").alias("first"), F.max("_at").alias("last")).collect()}
        latest = latest | {feed: max(last, latest.get(feed, last)) for feed, (_, last) in times.items()}
        closed = before
        if len(latest) == len(form.feeds):
            closed = max(t for t in (before, min(latest.values()) - form.lateness_s) if t is not None)

        folder = os.path.join(checkpoint, "open", str(batch_id))
        for feed in form.feeds:
            rows = batch.where(F.col("_feed") == feed).select(f"{feed}.*", "_at")
            if before is not None:
                if feed in times and times[feed][0] < before:
                    rows.where(F.col("_at") < before).drop("_at").write.mode("overwrite") \
                        .parquet(os.path.join(path, "_late", feed, f"batch_id={batch_id}"))
                rows = rows.where(F.col("_at") >= before)
            if batch_id:
                held = session.read.schema(rows.schema).parquet(table_path(os.path.join(checkpoint, "open", str(batch_id - 1)), feed))
                rows = rows.unionByName(held.where(F.col("_at") >= before - form.reach_s) if before is not None else held)
            rows = form.compact(rows) if form.compact else rows
            rows.write.mode("overwrite").parquet(table_path(folder, feed))
        for table in form.tables:
            read_table(session, data_dir, table).write.mode("overwrite").parquet(table_path(folder, table))
        batch.unpersist()
        made[batch_id] = folder

        if closed is not None:
            results = form.results(session, folder, before, closed).withColumn("batch_id", F.lit(batch_id))
            folders = [form.route, "batch_id"] if form.route else ["batch_id"]
            results.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)
        session.createDataFrame([(latest, closed)], "latest map<string,long>, closed long").coalesce(1) \
               .write.mode("overwrite").parquet(os.path.join(checkpoint, "progress", str(batch_id)))
        for old in [b for b in made if b < batch_id - 1]:  # batches before the last one never run again
            _remove(session, made.pop(old))

    writer = stream.writeStream.foreachBatch(close).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
