"""Jobs over login attempts: failure patterns and partitioned delivery.

A user's events are ordered by ``ts_s`` then ``seq`` (event time, ties by
arrival); re-sent events are separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_next_match, with_previous
from tidemark.operators.runs import accept_offers
from tidemark.sources.tables import read_table


def hour_bucket() -> F.Column:
    """Hour of ``ts_s``: splits one user's ordered events over several tasks."""
    return F.floor(F.col("ts_s") / 3600)


def event_order() -> list[F.Column]:
    return [F.col("ts_s"), F.col("seq")]


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events")


def login_fail_consecutive(spark: SparkSession, data_dir: str, within_s: int = 5) -> DataFrame:
    """Three adjacent failures of a user whose first and last are less than 5 s apart.

    Overlapping matches all count. Adjacent means no other event of the user
    (successes included) between them.
    """
    events = login_events(spark, data_dir).select("user_id", "event_type", "ts_s", "seq")
    prev = with_previous(events, ["user_id"], event_order(), hour_bucket(), ["event_type", "ts_s", "seq"], k=2)
    match = ((F.col("event_type") == "fail") & (F.col("prev1_event_type") == "fail")
             & (F.col("prev2_event_type") == "fail")
             & ((F.col("ts_s") - F.col("prev2_ts_s")) < within_s))
    return prev.where(match).select("user_id", F.col("prev2_seq").alias("first_seq"),
                                    F.col("prev2_ts_s").alias("first_ts"), F.col("ts_s").alias("last_ts"))


LOGIN_FAIL_CONSECUTIVE_SQL = """
WITH e AS (SELECT *, lag(event_type, 1) OVER w AS t1, lag(event_type, 2) OVER w AS t2,
                  lag(ts_s, 2) OVER w AS ts2, lag(seq, 2) OVER w AS seq2
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, seq))
SELECT user_id, seq2 AS first_seq, ts2 AS first_ts, ts_s AS last_ts FROM e
WHERE event_type = 'fail' AND t1 = 'fail' AND t2 = 'fail' AND ts_s - ts2 < 5
"""


def login_fail_pairs(spark: SparkSession, data_dir: str, within_s: int = 2) -> DataFrame:
    """Two adjacent failures of a user at most 2 s apart (a run of k gives k-1 pairs)."""
    events = login_events(spark, data_dir).select("user_id", "event_type", "ts_s", "seq")
    prev = with_previous(events, ["user_id"], event_order(), hour_bucket(), ["event_type", "ts_s", "seq"], k=1)
    match = ((F.col("event_type") == "fail") & (F.col("prev1_event_type") == "fail")
             & ((F.col("ts_s") - F.col("prev1_ts_s")) <= within_s))
    return prev.where(match).select("user_id", F.col("prev1_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
                                    F.col("prev1_ts_s").alias("first_ts"), F.col("ts_s").alias("second_ts"))


LOGIN_FAIL_PAIRS_SQL = """
WITH e AS (SELECT *, lag(event_type) OVER w AS t1, lag(ts_s) OVER w AS ts1, lag(seq) OVER w AS seq1
           FROM login_events WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, seq))
SELECT user_id, seq1 AS first_seq, seq AS second_seq, ts1 AS first_ts, ts_s AS second_ts FROM e
WHERE event_type = 'fail' AND t1 = 'fail' AND ts_s - ts1 <= 2
"""


def login_fail_burst(spark: SparkSession, data_dir: str, period_s: int = 5, min_failures: int = 3) -> DataFrame:
    """5-second periods opened by a failure that collect at least 3 failures without a success.

    A period is a quota of one: its first failure is accepted, and those within ``period_s`` are refused. It is
    cancelled if the user's next success comes within it.
    """
    events = login_events(spark, data_dir).select("user_id", "event_type", "ts_s", "seq")
    succeeds = F.coalesce(F.col("event_type") == "success", F.lit(False))
    until = with_next_match(events, ["user_id"], event_order(), hour_bucket(), succeeds, ["ts_s"], out_col="_success")
    marked = until.select("user_id", "ts_s", "seq", F.col("_success.ts_s").alias("_success_ts"),
                          F.coalesce(F.col("event_type") == "fail", F.lit(False)).alias("_offers"), succeeds.alias("_clears"))
    failures = accept_offers(marked, ["user_id"], "ts_s", "seq", "_offers", "_clears", 1, period_s)
    periods = failures.groupBy("user_id", "first").agg(F.min("ts_s").alias("period_start"), F.count("*").cast("int").alias("failures"),
                                                       F.min("_success_ts").alias("_success_ts"))
    whole = F.col("_success_ts").isNull() | (F.col("_success_ts") >= F.col("period_start") + period_s)
    return periods.where((F.col("failures") >= min_failures) & whole).select("user_id", "period_start", "failures")


def user_parity_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login events tagged with the partition chosen by user id parity (``bucket`` 0 or 1).

    Written with ``partitionBy("bucket")`` (as the job entry point does), each
    bucket is its own folder of many files, so no single task holds a bucket.
    """
    events = login_events(spark, data_dir)
    return events.select("seq", "user_id", F.pmod(F.col("user_id"), F.lit(2)).cast("int").alias("bucket"))


USER_PARITY_PARTITION_SQL = """
SELECT seq, user_id, CAST(user_id % 2 AS INTEGER) AS bucket FROM login_events
"""


def login_events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login events as appended to a relational table, values unchanged."""
    return login_events(spark, data_dir).select("seq", "user_id", "ip", "event_type", "ts_s")


LOGIN_EVENTS_APPEND_SQL = """
SELECT seq, user_id, ip, event_type, ts_s FROM login_events
"""
