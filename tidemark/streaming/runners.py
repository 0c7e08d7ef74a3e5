"""Checkpointed Structured Streaming runners for the jobs that have a live form.

Each runner returns the started ``StreamingQuery``. Every one writes through
a sink that is replay-safe with its checkpoint: the file sink's commit log,
or ``foreachBatch`` writing a folder named by the batch id with overwrite, so
a batch replayed after a lost executor or a restart replaces its own output
instead of adding a second copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_snapshot(table: DataFrame, snapshot_id: Column | int = 0) -> DataFrame:
    """One snapshot of a whole table: every row with its ``snapshot_id`` and the read instant."""
    sid = snapshot_id if not isinstance(snapshot_id, int) else F.lit(snapshot_id).cast("long")
    return table.select(sid.alias("snapshot_id"), F.current_timestamp().alias("polled_at"), *table.columns)


def start_table_poll(spark: SparkSession, load: Callable[[], DataFrame], path: str, checkpoint: str,
                     interval_s: int = 10):
    """Re-read a whole table every ``interval_s`` and write each read as a new snapshot.

    A rate source only paces the polls; each micro-batch calls ``load`` (for
    example a JDBC or Parquet read, partitioned by the reader) and writes
    ``path/snapshot_id=<batch>``, replacing that folder if the batch runs again.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def poll(_batch: DataFrame, batch_id: int) -> None:
        snap = table_snapshot(load(), batch_id).drop("snapshot_id")
        snap.write.mode("overwrite").parquet(os.path.join(path, f"snapshot_id={batch_id}"))

    return (ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
                 .trigger(processingTime=f"{interval_s} seconds").start())


def start_window_counts(stream: DataFrame, keys: Sequence[str], ts: str, size: str, slide: str | None,
                        lateness: str, path: str, checkpoint: str, available_now: bool = False):
    """Count rows per key in event-time windows and append each window once it closes.

    The watermark trails the largest event time by ``lateness``; a window is
    written when the watermark passes its end and its state is dropped, so
    state stays bounded by the open windows. Rows behind the watermark are
    not counted.
    """
    win = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    counts = (stream.withWatermark(ts, lateness).groupBy(win.alias("w"), *keys).count()
                    .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys,
                            "count"))
    writer = (counts.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


def start_topic_forward(stream: DataFrame, path: str, checkpoint: str, available_now: bool = False):
    """Forward records (``key``, ``value`` and where they come from) to an output folder of JSON lines, exactly once per source record."""
    writer = (stream.writeStream.format("json").outputMode("append")
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


def _is_recorded(spark: SparkSession, path: str, batch_id: int) -> bool:
    from pyspark.errors import AnalysisException

    try:
        done = spark.read.parquet(os.path.join(path, "_batches")).where(F.col("batch_id") == batch_id)
    except AnalysisException:
        return False
    return done.limit(1).count() > 0


def deliver_batch(batch: DataFrame, batch_id: int, path: str, row_id: str) -> bool:
    """Publish one micro-batch into the table at ``path`` exactly once; False when already recorded.

    The batch is written under ``batch_id=<id>`` with overwrite through Spark's
    file committer, so its rows become visible together when the write
    commits, and a retry of the same batch replaces rather than adds. The
    batch id is then recorded in ``_batches``; a recorded batch is skipped.
    Rows are deduplicated on ``row_id`` within the batch, so a source that
    hands the same row twice in one batch still lands it once.
    """
    spark = batch.sparkSession
    if _is_recorded(spark, path, batch_id):
        return False
    batch.dropDuplicates([row_id]).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(os.path.join(path, "_batches"))
    return True


def start_exactly_once_delivery(stream: DataFrame, path: str, checkpoint: str, row_id: str,
                                available_now: bool = False):
    """Deliver a stream into a table folder exactly once across task retries, stops and restarts.

    The checkpoint replays an unfinished batch with the same id after a
    restart; ``deliver_batch`` makes that replay add nothing.
    """
    writer = (stream.writeStream.foreachBatch(lambda df, bid: deliver_batch(df, bid, path, row_id))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_hot_items(stream: DataFrame, path: str, checkpoint: str, item_col: str = "item_id", ts: str = "event_time",
                    size: str = "1 hour", slide: str = "5 minutes", lateness: str = "1 minute", n: int = 5,
                    available_now: bool = False):
    """Live trending items: top ``n`` items per sliding window, written when the window closes and again when late rows change it.

    The watermark trails the largest event time of earlier batches by ``lateness``. Rows behind it are written to
    ``path/_late`` and count all the same: the windows that they fall in are ranked anew. Each batch writes its
    rankings under its id (a replay replaces its own folder); ``latest_hot_items`` reads the last one of each window.

    Counts are kept beside the checkpoint by the hour in which their windows end, so a batch reads only the hours
    that it closes or corrects.
    """
    from tidemark.operators.ranking import top_n

    store, progress = os.path.join(checkpoint, "window_counts"), os.path.join(checkpoint, "window_progress")
    hour_us = 3_600_000_000

    def rank(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, hours = None, set()
        if batch_id > 0:
            before, unfinished = spark.read.parquet(os.path.join(progress, str(batch_id - 1))).first()
            hours.update(unfinished)
        first, behind = batch.agg(F.unix_micros(F.min(ts)), F.unix_micros(F.max(ts) - F.expr(f"interval '{lateness}'"))).first()
        closed = max((t for t in (before, behind) if t is not None), default=None)
        if before is not None and first is not None and first < before:
            batch.where(F.unix_micros(ts) < before).write.mode("overwrite") \
                 .parquet(os.path.join(path, "_late", f"batch_id={batch_id}"))

        end = F.unix_micros("window_end")
        counts = (batch.groupBy(F.window(F.col(ts), size, slide).alias("w"), item_col).agg(F.count(F.lit(1)).alias("cnt"))
                       .select(F.col("w.end").alias("window_end"), item_col, "cnt")
                       .withColumns({"hour": F.floor(end / hour_us), "batch_id": F.lit(batch_id)}).persist())
        hours.update(r.hour for r in counts.select("hour").distinct().collect())
        counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch_id").parquet(store)
        counts.unpersist()

        if hours:
            read = [h for h in hours if h * hour_us <= closed] or hours
            kept = spark.read.option("basePath", store).parquet(*[os.path.join(store, f"hour={h}") for h in sorted(read)])
            changed = (F.col("batch_id") == batch_id) | (end > before) if before is not None else F.lit(True)
            windows = kept.where((end <= closed) & changed).select("window_end").distinct()
            totals = kept.join(windows, "window_end", "left_semi").groupBy("window_end", item_col).agg(F.sum("cnt").alias("cnt"))
            ranked = top_n(totals, ["window_end"], [F.col("cnt").desc(), F.col(item_col).asc()], n)
            ranked.select("window_end", item_col, "cnt", "rank").write.mode("overwrite") \
                  .parquet(os.path.join(path, f"batch_id={batch_id}"))
        unfinished = [h for h in hours if (h + 1) * hour_us > closed]
        spark.createDataFrame([(closed, unfinished)], "closed long, unfinished array<long>").coalesce(1) \
             .write.mode("overwrite").parquet(os.path.join(progress, str(batch_id)))

    writer = stream.writeStream.foreachBatch(rank).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_hot_items(spark: SparkSession, path: str) -> DataFrame:
    """The last ranking of each closed window that ``start_hot_items`` wrote to ``path``."""
    ranked = spark.read.parquet(path)
    last = ranked.groupBy("window_end").agg(F.max("batch_id").alias("batch_id"))
    return ranked.join(last, ["window_end", "batch_id"], "left_semi").drop("batch_id")
