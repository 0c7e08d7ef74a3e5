"""Jobs over the user behaviour feed (one action of one user on one item).

Each job is a function ``(spark, data_dir) -> DataFrame``. The constants named
``*_SQL`` state the same result in plain SQL over the raw tables; the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import traffic
from tidemark.operators.late import route_late
from tidemark.operators.similarity import similar_items as most_similar
from tidemark.operators.windows import (
    cumulative_window_agg,
    event_time,
    session_window_agg,
    tumbling_window_agg,
)
from tidemark.sources.tables import read_table


def behavior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The behaviour feed with ``event_time`` derived from ``ts_s``."""
    return read_table(spark, data_dir, "user_behavior").withColumn("event_time", event_time("ts_s"))


def page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows whose behaviour is exactly ``pv``."""
    return behavior_events(spark, data_dir).where(F.col("behavior") == "pv")


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items by page views in 1-hour windows sliding every 5 minutes."""
    return traffic.hot_items(page_view_events(spark, data_dir), size_s=3600, slide_s=300, n=5)


HOT_ITEMS_SQL = """
WITH pv AS (SELECT item_id, ts_s - ts_s % 300 AS pane FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, pane - i * 300 AS ws FROM pv, range(0, 12) AS r(i)),
c AS (SELECT ws, item_id, count(*) AS cnt FROM w GROUP BY ws, item_id),
r AS (SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, item_id, cnt,
             CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, item_id) AS INTEGER) AS rank FROM c)
SELECT window_end, item_id, cnt, rank FROM r WHERE rank <= 5
"""


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's top-5 item ranking rendered as one text block."""
    return traffic.hot_items_report(hot_items(spark, data_dir))


HOT_ITEMS_REPORT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end,
       'window_end=' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No.' || rank || ' item=' || item_id || ' count=' || cnt, chr(10) ORDER BY rank) AS report
FROM h GROUP BY window_end
"""


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour."""
    return traffic.page_views(page_view_events(spark, data_dir), size_s=3600)


PAGE_VIEWS_SQL = """
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""


def hourly_views_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views as CSV-ready text: ``window_start`` formatted, then ``pv``."""
    pv = page_views(spark, data_dir)
    return pv.select(F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("window_start"), "pv")


HOURLY_VIEWS_CSV_EXPORT_SQL = f"""
SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start, pv FROM ({PAGE_VIEWS_SQL})
"""


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct page-view users per hour."""
    return traffic.unique_visitors(page_view_events(spark, data_dir), size_s=3600)


UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((ts_s - ts_s % 3600) * 1000000) AS window_start,
       make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2
"""


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly visitors as set bits of a 2^29-bit map keyed by a base-61 string hash."""
    return traffic.unique_visitors_bitmap(page_view_events(spark, data_dir), size_s=3600, bits=29, base=61)


UNIQUE_VISITORS_BITMAP_SQL = """
WITH u AS (SELECT DISTINCT ts_s - ts_s % 3600 AS ws, CAST(user_id AS VARCHAR) AS s
           FROM user_behavior WHERE behavior = 'pv'),
o AS (SELECT ws, list_reduce(list_prepend(0::BIGINT, list_transform(string_split(s, ''), lambda c: ord(c)::BIGINT)),
                             lambda h, c: (h * 61 + c) % 536870912) AS off FROM u)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, count(DISTINCT off) AS uv FROM o GROUP BY ws
"""


def unique_visitors_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct page-view users per hour in fixed memory per window."""
    return traffic.unique_visitors_estimate(page_view_events(spark, data_dir), size_s=3600, rsd=0.01)


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the visitor count at the moment each new page-view visitor appears."""
    return traffic.running_unique_visitors(page_view_events(spark, data_dir), ts_col="ts_s", size_s=3600)


RUNNING_UNIQUE_VISITORS_SQL = """
WITH f AS (SELECT ts_s - ts_s % 3600 AS ws, user_id, min(ts_s) AS first_ts
           FROM user_behavior WHERE behavior = 'pv' GROUP BY 1, 2)
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, user_id, first_ts,
       row_number() OVER (PARTITION BY ws ORDER BY first_ts, user_id) AS uv_so_far
FROM f
"""


def global_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two users with the most actions over the whole feed."""
    events = read_table(spark, data_dir, "user_behavior")
    return traffic.most_active(events, "user_id", 2).select("rank", "user_id", "cnt")


GLOBAL_TOP_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS cnt FROM user_behavior GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, user_id) AS INTEGER) AS rank, user_id, cnt
FROM c ORDER BY cnt DESC, user_id LIMIT 2
"""


def window_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most active users in each hour."""
    events = behavior_events(spark, data_dir)
    from tidemark.operators.windows import tumbling_window
    hourly = tumbling_window(events, "event_time", 3600)
    top = traffic.most_active(hourly, "user_id", 2, window_keys=["window_start", "window_end"])
    return top.select("window_start", "window_end", "rank", "user_id", "cnt")


WINDOW_TOP_USERS_SQL = """
WITH c AS (SELECT ts_s - ts_s % 3600 AS ws, user_id, count(*) AS cnt FROM user_behavior GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, user_id) AS INTEGER) AS rank FROM c)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       rank, user_id, cnt
FROM r WHERE rank <= 2
"""


def user_sessions(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Each user's actions grouped into sessions split by more than 30 minutes of inactivity.

    Rows are first counted per (user, second): a user's repeated actions in
    one second are one session point, which bounds the session merge per user
    by the seconds in the time range rather than by the user's row count.
    """
    events = read_table(spark, data_dir, "user_behavior")
    per_second = (events.groupBy("user_id", "ts_s").agg(F.count(F.lit(1)).alias("_n"))
                        .withColumn("event_time", event_time("ts_s")))
    sessions = session_window_agg(per_second, "event_time", gap_s, ["user_id"],
                                  [F.sum("_n").alias("events")])
    return sessions.select("user_id", "session_start", "session_end", F.col("events").cast("long"))


USER_SESSIONS_SQL = """
WITH t AS (SELECT user_id, ts_s, count(*) AS n FROM user_behavior GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) <= 1800 THEN 0 ELSE 1 END AS brk
      FROM t),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts_s ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start,
       make_timestamp((max(ts_s) + 1800) * 1000000) AS session_end, sum(n)::BIGINT AS events
FROM s GROUP BY user_id, sid
"""


def cumulative_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user action counts in hourly windows growing in 30-minute steps."""
    events = behavior_events(spark, data_dir)
    return cumulative_window_agg(events, "event_time", 1800, 3600, ["user_id"]) \
        .select("user_id", "window_start", "window_end", "cnt")


CUMULATIVE_USER_COUNTS_SQL = """
WITH b AS (SELECT user_id, ts_s - ts_s % 3600 AS h, ts_s FROM user_behavior),
e AS (SELECT user_id, h, h + 1800 AS we FROM b WHERE ts_s < h + 1800
      UNION ALL SELECT user_id, h, h + 3600 AS we FROM b)
SELECT user_id, make_timestamp(h * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
       count(*) AS cnt
FROM e GROUP BY user_id, h, we
"""


def offset_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per behaviour in hourly windows shifted to start 10 minutes past the hour."""
    events = behavior_events(spark, data_dir).where(F.col("behavior").isNotNull())
    return tumbling_window_agg(events, "event_time", 3600, ["behavior"], [F.count(F.lit(1)).alias("cnt")],
                               offset_s=600).select("behavior", "window_start", "window_end", "cnt")


OFFSET_HOURLY_COUNTS_SQL = """
WITH b AS (SELECT behavior, ts_s - (ts_s - 600) % 3600 AS ws FROM user_behavior WHERE behavior IS NOT NULL)
SELECT behavior, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(*) AS cnt
FROM b GROUP BY behavior, ws
"""


def arrival_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per behaviour in 10-minute windows of arrival time (``recv_ts``)."""
    events = read_table(spark, data_dir, "user_behavior")
    return tumbling_window_agg(events, "recv_ts", 600, ["behavior"], [F.count(F.lit(1)).alias("cnt")]) \
        .select("window_start", "window_end", "behavior", "cnt")


ARRIVAL_TIME_COUNTS_SQL = """
WITH b AS (SELECT behavior, epoch_us(recv_ts) AS a FROM user_behavior)
SELECT make_timestamp(a - a % 600000000) AS window_start, make_timestamp(a - a % 600000000 + 600000000) AS window_end,
       behavior, count(*) AS cnt
FROM b GROUP BY 1, 2, 3
"""


def late_behavior_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour rows that arrived after their hourly window closed under a 3-second watermark."""
    events = read_table(spark, data_dir, "user_behavior")
    routed = route_late(events, F.col("ts_s"), "recv_ts", window_s=3600, delay_s=3)
    return routed.where("late").select("user_id", "item_id", "behavior", "ts_s", "recv_ts", "window_end")


def on_time_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hourly window among the behaviour rows that were on time (the rows the late route keeps)."""
    events = read_table(spark, data_dir, "user_behavior")
    routed = route_late(events, F.col("ts_s"), "recv_ts", window_s=3600, delay_s=3)
    return routed.where(~F.col("late")).groupBy("window_end").agg(F.count(F.lit(1)).alias("rows"))


LATE_BEHAVIOR_ROUTE_SQL = """
WITH b AS (SELECT *, epoch_us(recv_ts) AS a FROM user_behavior),
w AS (SELECT *, max(ts_s) OVER (ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM b)
SELECT user_id, item_id, behavior, ts_s, make_timestamp(a) AS recv_ts,
       make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end
FROM w WHERE wm IS NOT NULL AND ts_s - ts_s % 3600 + 3600 <= wm
"""


def behavior_record_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows passing the page-view filter, as one row."""
    events = read_table(spark, data_dir, "user_behavior")
    is_pv = F.coalesce(F.col("behavior") == "pv", F.lit(False))
    return events.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(is_pv).alias("rows_pv")) \
        .select("rows_in", "rows_pv", (F.col("rows_in") - F.col("rows_pv")).alias("rows_other"))


BEHAVIOR_RECORD_COUNTER_SQL = """
SELECT count(*) AS rows_in, count(*) FILTER (WHERE behavior = 'pv') AS rows_pv,
       count(*) - count(*) FILTER (WHERE behavior = 'pv') AS rows_other
FROM user_behavior
"""


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 categories by page views in 1-hour windows sliding every 5 minutes (views with a category)."""
    views = page_view_events(spark, data_dir).where(F.col("category_id").isNotNull())
    ranked = traffic.hot_items(views, item_col="category_id", size_s=3600, slide_s=300, n=5)
    return ranked


HOT_CATEGORIES_SQL = """
WITH pv AS (SELECT category_id, ts_s - ts_s % 300 AS pane FROM user_behavior
            WHERE behavior = 'pv' AND category_id IS NOT NULL),
w AS (SELECT category_id, pane - i * 300 AS ws FROM pv, range(0, 12) AS r(i)),
c AS (SELECT ws, category_id, count(*) AS cnt FROM w GROUP BY ws, category_id),
r AS (SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, category_id, cnt,
             CAST(row_number() OVER (PARTITION BY ws ORDER BY cnt DESC, category_id) AS INTEGER) AS rank FROM c)
SELECT window_end, category_id, cnt, rank FROM r WHERE rank <= 5
"""


def session_conversion(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """Per hour of session start: behaviour sessions (30-minute gap), those with a ``buy``, and the share.

    Sessions are built as in ``user_sessions`` (actions counted per user and
    second first, so a hot user's merge is bounded by seconds, not rows).
    """
    events = read_table(spark, data_dir, "user_behavior")
    per_second = (events.groupBy("user_id", "ts_s")
                        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("behavior") == "buy", 1)).alias("_b"))
                        .withColumn("event_time", event_time("ts_s")))
    sessions = session_window_agg(per_second, "event_time", gap_s, ["user_id"], [F.sum("_b").alias("buys")])
    per_hour = sessions.groupBy(F.date_trunc("hour", "session_start").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("buys") > 0, True)).alias("buying_sessions"))
    return per_hour.withColumn("conversion", F.col("buying_sessions") / F.col("sessions"))


SESSION_CONVERSION_SQL = """
WITH t AS (SELECT user_id, ts_s, count(*) FILTER (WHERE behavior = 'buy') AS b FROM user_behavior GROUP BY 1, 2),
g AS (SELECT *, CASE WHEN ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) <= 1800 THEN 0 ELSE 1 END AS brk
      FROM t),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts_s ROWS UNBOUNDED PRECEDING) AS sid FROM g),
x AS (SELECT user_id, sid, min(ts_s) AS start_s, sum(b) AS buys FROM s GROUP BY user_id, sid)
SELECT make_timestamp((start_s - start_s % 3600) * 1000000) AS hour_start, count(*) AS sessions,
       count(*) FILTER (WHERE buys > 0) AS buying_sessions, count(*) FILTER (WHERE buys > 0) / count(*) AS conversion
FROM x GROUP BY 1
"""


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC day: distinct users who viewed, carted and bought an item of the category.

    Flags are first reduced per (category, day, user), so a trending category's
    rows spread over its many users before the per-category count.
    """
    events = read_table(spark, data_dir, "user_behavior").where(F.col("category_id").isNotNull())
    day = F.to_date(F.timestamp_seconds("ts_s"))
    per_user = events.groupBy("category_id", day.alias("day"), "user_id").agg(
        *[F.max(F.when(F.col("behavior") == b, 1).otherwise(0)).alias(b) for b in ("pv", "cart", "buy")])
    return per_user.groupBy("category_id", "day").agg(
        F.sum("pv").alias("viewers"), F.sum("cart").alias("carters"), F.sum("buy").alias("buyers"))


CATEGORY_FUNNEL_SQL = """
SELECT category_id, CAST(to_timestamp(ts_s) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior WHERE category_id IS NOT NULL GROUP BY 1, 2
"""


ON_TIME_HOURLY_COUNTS_SQL = """
WITH b AS (SELECT *, epoch_us(recv_ts) AS a FROM user_behavior),
w AS (SELECT *, max(ts_s) OVER (ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm FROM b)
SELECT make_timestamp((ts_s - ts_s % 3600 + 3600) * 1000000) AS window_end, count(*) AS rows
FROM w WHERE wm IS NULL OR ts_s - ts_s % 3600 + 3600 > wm GROUP BY 1
"""


def visitor_retention(spark: SparkSession, data_dir: str, offset_s: int = 8 * 3600) -> DataFrame:
    """Of the visitors first seen on a local day (UTC+8), how many view a page again on each later day, and their share.

    Each visitor's days meet in one small set, so the page views are shuffled once, at most one per visitor, day and task.
    """
    views = read_table(spark, data_dir, "user_behavior").where(F.col("behavior") == "pv")
    days = views.groupBy("user_id").agg(F.collect_set(F.floor((F.col("ts_s") + offset_s) / 86400).cast("int")).alias("days"))
    visits = days.select(F.array_min("days").alias("_first"), F.explode("days").alias("_day"))
    counts = visits.groupBy("_first", (F.col("_day") - F.col("_first")).alias("days_later")).agg(F.count("*").alias("visitors"))
    cohort = Window.partitionBy("_first").orderBy("days_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(F.date_from_unix_date("_first").alias("first_day"), "days_later", "visitors",
                         (F.col("visitors") / F.first("visitors").over(cohort)).alias("share"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS day FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
c AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS visitors FROM f GROUP BY ALL)
SELECT c.first_day, c.days_later, c.visitors, c.visitors / z.visitors AS share
FROM c JOIN c z ON z.first_day = c.first_day AND z.days_later = 0
"""


def similar_items(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Recommendations: for each item the 5 others whose interested users (who carted, favoured or bought it) overlap most with its own."""
    interests = read_table(spark, data_dir, "user_behavior").where(F.col("behavior").isin("cart", "fav", "buy"))
    found = most_similar(interests, "item_id", "user_id", n)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("other").alias("other_item_id"), "users_both", "similarity")


SIMILAR_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT item_id, user_id FROM user_behavior
           WHERE behavior IN ('cart', 'fav', 'buy') AND item_id IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT item_id, count(*) AS n FROM i GROUP BY item_id),
b AS (SELECT x.item_id, y.item_id AS other_item_id, count(*) AS users_both
      FROM i x JOIN i y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL),
r AS (SELECT b.*, users_both / (s.n + o.n - users_both) AS similarity
      FROM b JOIN s USING (item_id) JOIN s o ON o.item_id = b.other_item_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, users_both, similarity
FROM r QUALIFY rank <= 5
"""
