"""Loading the raw text feeds into typed tables, with an account of every row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.customers import CUSTOMER_JSON_INGEST_SQL, parse_customer_messages
from tidemark.plans.oil import OIL_METRIC_INGEST_SQL
from tidemark.plans.sensors import SENSOR_INGEST_SQL
from tidemark.plans.weblog import ACCESS_LOG_INGEST_SQL
from tidemark.sources.ingest import parse_access_log, parse_metric_lines, parse_sensor_lines
from tidemark.sources.tables import read_table

#: Per feed its offset, its text, its parser, whether a parsed row is valid, and the columns of the typed table.
FEEDS = {
    "web_log": ("log_offset", "line", parse_access_log, "not rejected", ["ip", "user_name", "event_time", "method", "url"]),
    "sensor_lines": ("line_no", "line", parse_sensor_lines, "status = 'ok'", ["sensor_id", "ts_s", "temperature"]),
    "oil_lines": ("line_no", "line", parse_metric_lines, "status = 'ok'", ["equip_id", "ts", "metrics"]),
    "customer_msgs": ("msg_offset", "payload", parse_customer_messages, "status = 'ok'", ["msg_ts", "cust_id", "cust_info", "cust_phone", "cust_key"]),
}
OUTCOMES = ("loaded", "repeated", "rejected", "blank")


def feed_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Every row of a feed: its offset, its text, the typed columns and its ``outcome``.

    ``blank``: white space only. ``rejected``: not valid, or null. ``repeated``: valid, but equal to a row with a smaller
    offset in all else. ``loaded``: all others. Repeats are found by fingerprint: a line that is logged very often is
    reduced to its smallest offset before it is shuffled, and rows then look that up by fingerprint and offset.
    """
    offset, text, parse, valid, typed = FEEDS[feed]
    raw = read_table(spark, data_dir, feed)
    same = F.sha2(F.concat_ws("\n", *[F.col(c).cast("string") for c in raw.columns if c != offset]), 256)
    rows = parse(raw.withColumn("_same", same))
    rows = rows.withColumn("outcome", F.when(F.col(text).rlike(r"^[ \t\r\n]*\z"), "blank").when(~F.expr(valid), "rejected"))
    first = (rows.where(F.col("outcome").isNull()).groupBy("_same").agg(F.min(offset).alias(offset))
                 .withColumn("_first", F.lit(True)))
    return (rows.join(first, ["_same", offset], "left")
                .withColumn("outcome", F.coalesce("outcome", F.when(F.col("_first"), "loaded").otherwise("repeated")))
                .select(offset, text, *typed, "outcome"))


def raw_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed, empty ones too: its rows, and how many were loaded, repeated, rejected and blank."""
    def account(feed: str) -> DataFrame:
        counts = [F.count(F.when(F.col("outcome") == outcome, True)).alias(outcome) for outcome in OUTCOMES]
        return feed_rows(spark, data_dir, feed).agg(F.count("*").alias("rows_in"), *counts).select(F.lit(feed).alias("feed"), "rows_in", *OUTCOMES)

    return reduce(DataFrame.unionAll, map(account, FEEDS))


def write_feeds(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Writes the loaded rows of each feed to ``out_dir/FEED``, and all rejected rows (feed, offset, original text) to ``out_dir/rejected``.

    Fails if one of these folders exists.
    """
    rejected = []
    for feed, (offset, text, _, _, typed) in FEEDS.items():
        rows = feed_rows(spark, data_dir, feed)
        rows.where("outcome = 'loaded'").select(offset, *typed).write.parquet(f"{out_dir}/{feed}")
        rejected.append(rows.where("outcome = 'rejected'").select(F.lit(feed).alias("feed"), F.col(offset).alias("offset"), F.col(text).alias("text")))
    reduce(DataFrame.unionAll, rejected).write.parquet(f"{out_dir}/rejected")


def _account_sql(feed: str, offset: str, text: str, others: str, valid: str) -> str:
    return rf"""
SELECT '{feed}' AS feed, count(*) AS rows_in, count(*) FILTER (WHERE o = 'loaded') AS loaded, count(*) FILTER (WHERE o = 'repeated') AS repeated,
       count(*) FILTER (WHERE o = 'rejected') AS rejected, count(*) FILTER (WHERE o = 'blank') AS blank
FROM (SELECT CASE WHEN regexp_full_match({text}, '[ \t\r\n]*') THEN 'blank' WHEN {text} IS NULL OR {offset} NOT IN ({valid}) THEN 'rejected'
                  WHEN {offset} > min({offset}) OVER (PARTITION BY {others}) THEN 'repeated' ELSE 'loaded' END AS o FROM {feed})"""


RAW_FEEDS_LOAD_SQL = " UNION ALL ".join([
    _account_sql("web_log", "log_offset", "line", "line", f"SELECT log_offset FROM ({ACCESS_LOG_INGEST_SQL}) WHERE NOT rejected"),
    _account_sql("sensor_lines", "line_no", "line", "line", f"SELECT line_no FROM ({SENSOR_INGEST_SQL}) WHERE status = 'ok'"),
    _account_sql("oil_lines", "line_no", "line", "line", f"SELECT line_no FROM ({OIL_METRIC_INGEST_SQL})"),
    _account_sql("customer_msgs", "msg_offset", "payload", "msg_ts, payload", f"SELECT msg_offset FROM ({CUSTOMER_JSON_INGEST_SQL}) WHERE status = 'ok'"),
])
