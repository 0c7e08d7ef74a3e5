"""Keyed tables that batches are merged into: latest profiles, histories.

A table is cut into buckets by key. A batch rewrites only the buckets of its keys, under its own batch id, from what
earlier batches left there; readers take the newest copy of each bucket. So a batch that stops half-way changes nothing, and
one that runs again replaces its own copies and leaves the table as it was.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


def read_merged(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The table at ``path``, or as it was before a batch; None if no batch has written it yet."""
    try:
        copies = spark.read.parquet(path)
    except AnalysisException:
        return None
    copies = copies if before is None else copies.where(F.col("batch_id") < before)
    newest = copies.groupBy("bucket").agg(F.max("batch_id").alias("batch_id"))
    return copies.join(F.broadcast(newest), ["bucket", "batch_id"], "left_semi").drop("batch_id")  # a row for each bucket


def merge_batch(rows: DataFrame, batch_id: int, path: str, key: str, merge: Merge, buckets: int = 64) -> None:
    """Merge ``rows`` into the table at ``path`` by ``merge(old rows of the same keys or None, new rows)``."""
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows = rows.withColumn("bucket", bucket).persist()
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if touched:
        old = read_merged(spark, path, batch_id)
        old = old.where(F.col("bucket").isin(touched)).drop("bucket") if old is not None else None
        merged = merge(old, rows.drop("bucket")).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(path, f"batch_id={batch_id}"))
    rows.unpersist()


def start_merging(stream: DataFrame, path: str, checkpoint: str, key: str, merge: Merge, available_now: bool = False):
    """Merge a stream into the table at ``path``, batch by batch."""
    writer = (stream.writeStream.foreachBatch(lambda rows, batch_id: merge_batch(rows, batch_id, path, key, merge))
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_profiles(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Each customer's last profile."""
    rows = new.select("cust_id", "cust_info", "cust_phone", "msg_offset")
    rows = rows if old is None else rows.unionByName(old)
    last = rows.groupBy("cust_id").agg(F.max(F.struct("msg_offset", "cust_info", "cust_phone")).alias("last"))
    return last.select("cust_id", "last.cust_info", "last.cust_phone", "last.msg_offset")


def profile_histories(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Each customer's versions, the open one closed where new messages bring another profile. Messages come in order of their offsets."""
    from tidemark.plans.customers import profile_versions

    if old is not None:
        new = new.unionByName(old.withColumnRenamed("valid_from", "msg_ts").select(*new.columns))
    return profile_versions(new)
