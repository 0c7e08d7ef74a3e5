"""Jobs over raw web server log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import jvm_string_hash, scaled_hash
from tidemark.operators.late import arrival_watermark
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import sliding_window_agg, tumbling_window_agg
from tidemark.sources.ingest import parse_access_log
from tidemark.sources.tables import read_table

# Arrival buckets of log offsets for the arrival-order watermark.
OFFSET_BUCKET = 1 << 14


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_table(spark, data_dir, "web_log"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests: ``log_offset, ip, user_name, event_time, method, url``."""
    return (parsed_log(spark, data_dir).where(~F.col("rejected"))
            .select("log_offset", "ip", "user_name", "event_time", "method", "url"))


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line typed, or marked rejected with nulls."""
    return parsed_log(spark, data_dir).select("log_offset", "ip", "user_name", "event_time", "method", "url",
                                              "rejected")


ACCESS_LOG_INGEST_SQL = r"""
WITH s AS (SELECT log_offset, string_split(line, ' ') AS p FROM web_log),
t AS (SELECT *, CASE WHEN regexp_full_match(coalesce(p[4], ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS et FROM s),
v AS (SELECT *, (len(p) >= 7 AND length(p[1]) > 0 AND length(p[6]) > 0 AND length(p[7]) > 0 AND et IS NOT NULL) AS ok
      FROM t)
SELECT log_offset, CASE WHEN ok THEN p[1] END AS ip, CASE WHEN ok THEN p[2] END AS user_name,
       CASE WHEN ok THEN et END AS event_time, CASE WHEN ok THEN p[6] END AS method,
       CASE WHEN ok THEN p[7] END AS url, NOT ok AS rejected
FROM v
"""

VALID_REQUESTS_SQL = f"(SELECT * EXCLUDE (rejected) FROM ({ACCESS_LOG_INGEST_SQL}) WHERE NOT rejected)"


def hot_pages(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5, n: int = 3,
              delay_s: int = 3, lateness_s: int = 60) -> DataFrame:
    """Top 3 GET URLs per 10-minute window sliding every 5 seconds; late rows revise
    counts for one minute after a window closes.

    The watermark a line saw is the largest event time among valid lines with
    a smaller offset, minus 3 s. A line counts in its windows that were still
    open (``end + lateness > watermark``); lines too late for every window
    count nowhere.
    """
    reqs = requests(spark, data_dir)
    et_s = F.unix_seconds(F.col("event_time"))
    marked = arrival_watermark(reqs, et_s, F.col("log_offset"), delay_s, OFFSET_BUCKET)
    gets = marked.where(F.col("method") == "GET")
    # Window start s still counts when s + size + lateness > watermark.
    min_start = (F.col("watermark_s") - F.lit(size_s + lateness_s) + F.lit(1)) * F.lit(1_000_000)
    counts = sliding_window_agg(gets, "event_time", size_s, slide_s, ["url"], min_start=min_start)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url").asc()], n)
    return ranked.select("window_end", "url", "cnt", "rank")


HOT_PAGES_SQL = f"""
WITH r AS {VALID_REQUESTS_SQL},
w AS (SELECT *, epoch(event_time)::BIGINT AS et,
             max(epoch(event_time)::BIGINT) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
      FROM r),
x AS (SELECT url, et - et % 5 - i * 5 AS ws, wm FROM w, range(0, 120) AS q(i) WHERE method = 'GET'),
c AS (SELECT ws, url, count(*) AS cnt FROM x WHERE wm IS NULL OR ws + 660 > wm GROUP BY ws, url),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, url) AS INTEGER) AS rank FROM c)
SELECT make_timestamp((ws + 600) * 1000000) AS window_end, url, cnt, rank FROM k WHERE rank <= 3
"""


def method_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP method (``count``) in one-minute windows."""
    return tumbling_window_agg(requests(spark, data_dir), "event_time", 60, ["method"], [F.count(F.lit(1)).alias("count")])


def minute_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per HTTP method per minute, with the window end as text."""
    return method_windows(spark, data_dir).select(
        "method", F.date_format("window_end", "yyyy-MM-dd HH:mm:ss").alias("window_end_text"), F.col("count").alias("cnt"))


MINUTE_METHOD_COUNTS_SQL = f"""
SELECT method, strftime(time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S')
       AS window_end_text, count(*) AS cnt
FROM {VALID_REQUESTS_SQL} GROUP BY 1, 2
"""


def url_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty piece of each URL split on ``_`` and ``?``, with its position and length."""
    pieces = F.filter(F.split(F.col("url"), "[_?]", -1), lambda p: F.length(p) > 0)
    return (requests(spark, data_dir)
            .select("log_offset", F.posexplode(pieces).alias("pos", "token"))
            .select("log_offset", (F.col("pos") + 1).cast("int").alias("pos"), "token",
                    F.length("token").cast("int").alias("token_length")))


URL_TOKENS_SQL = f"""
WITH t AS (SELECT log_offset, unnest(list_filter(regexp_split_to_array(url, '[_?]'), lambda x: length(x) > 0)) AS token
           FROM {VALID_REQUESTS_SQL}),
u AS (SELECT log_offset, list_filter(regexp_split_to_array(url, '[_?]'), lambda x: length(x) > 0) AS l FROM {VALID_REQUESTS_SQL})
SELECT log_offset, CAST(i AS INTEGER) AS pos, l[i] AS token, CAST(length(l[i]) AS INTEGER) AS token_length
FROM u, range(1, len(l) + 1) AS q(i)
"""


def ip_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's IP with its JVM string hash and the scaled hash ``h * 23 - 10000``."""
    reqs = requests(spark, data_dir).select("log_offset", "ip", jvm_string_hash(F.col("ip")).alias("ip_hash"))
    return reqs.select("log_offset", "ip", "ip_hash", scaled_hash(F.col("ip_hash"), 23, -10000).alias("ip_hash_scaled"))


IP_FINGERPRINT_SQL = f"""
WITH h AS (SELECT log_offset, ip,
                  list_reduce(list_prepend(0::BIGINT, list_transform(string_split(ip, ''), lambda c: ord(c)::BIGINT)),
                              lambda a, c: (a * 31 + c) % 4294967296) AS u
           FROM {VALID_REQUESTS_SQL}),
s AS (SELECT log_offset, ip, CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS h FROM h),
t AS (SELECT *, ((h * 23 - 10000) % 4294967296 + 4294967296) % 4294967296 AS v FROM s)
SELECT log_offset, ip, CAST(h AS INTEGER) AS ip_hash,
       CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS ip_hash_scaled
FROM t
"""
