"""Declared schemas of the raw feeds and a reader that applies them.

Every feed is read with its schema, never inferred, so a column that changes
type upstream fails loudly at the scan instead of deep inside a job. Reading
Parquet this way keeps projection and filter push-down: a job that needs two
columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]),
    "web_log": T.StructType([
        T.StructField("log_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "login_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "pay_receipts": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts_s", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]),
    "sensor_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "oil_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "app_marketing": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
    "customer_msgs": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "rule_versions": T.StructType([
        T.StructField("rule_key", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
    ]),
    "control_switches": T.StructType([
        T.StructField("switch_id", T.LongType()),
        T.StructField("set_at", T.TimestampType()),
        T.StructField("control", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one feed as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_feed_stream(spark: SparkSession, data_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one feed of ``data_dir``: its ``<name>.parquet`` folder of arriving files, or,
    when that is a single file, the files of ``data_dir`` named ``<name>.parquet``."""
    path = table_path(data_dir, name)
    local = "://" not in path
    if local and os.path.isfile(path):
        reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(data_dir)
    return read_stream(spark, path, name, max_files_per_trigger)
