"""Jobs over the ad click feed: fraud capping, regional counts, per-user totals.

``seq`` is the arrival order and unique per row; re-sent clicks carry their
own ``seq`` and count as separate clicks everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_running_totals
from tidemark.operators.ranking import top_n
from tidemark.operators.runs import accept_offers
from tidemark.operators.traffic import cap_per_group
from tidemark.operators.windows import event_time, sliding_window_agg
from tidemark.sources.tables import read_table


def hour_bucket() -> F.Column:
    """Hour of ``ts_s``: splits one key's ordered rows over several tasks."""
    return F.floor(F.col("ts_s") / 3600)


SEQ_BUCKET_WIDTH = 1 << 16


def ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def local_day(ts_s: str, offset_s: int) -> F.Column:
    """Calendar date of epoch seconds in a fixed UTC offset."""
    return F.date_from_unix_date(F.floor((F.col(ts_s) + F.lit(offset_s)) / 86400).cast("int"))


def blacklist_routes(clicks: DataFrame, cap: int = 100, offset_s: int = 8 * 3600) -> DataFrame:
    """Route each click: ``pass`` for the first ``cap`` per (user, ad, local day), ``warn``
    for the next one, ``drop`` after. Counts restart at local midnight."""
    with_day = clicks.withColumn("day", local_day("ts_s", offset_s))
    return cap_per_group(with_day, "seq", ["user_id", "ad_id", "day"],
                         [F.col("ts_s").asc(), F.col("seq").asc()], cap)


def click_blacklist(spark: SparkSession, data_dir: str, cap: int = 100, offset_s: int = 8 * 3600) -> DataFrame:
    """Cap ad clicks at 100 per user, ad and UTC+8 day; warn once on the 101st."""
    routed = blacklist_routes(ad_clicks(spark, data_dir), cap, offset_s)
    return routed.select("seq", "user_id", "ad_id", "day", "route")


CLICK_BLACKLIST_SQL = """
WITH d AS (SELECT seq, user_id, ad_id, CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS day, ts_s
           FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY ts_s, seq) AS k FROM d)
SELECT seq, user_id, ad_id, day,
       CASE WHEN k <= 100 THEN 'pass' WHEN k = 101 THEN 'warn' ELSE 'drop' END AS route
FROM n
"""


def passed_clicks(spark: SparkSession, data_dir: str, cap: int = 100, offset_s: int = 8 * 3600) -> DataFrame:
    """The clicks that ``click_blacklist`` lets pass."""
    clicks = ad_clicks(spark, data_dir).withColumn("day", local_day("ts_s", offset_s))
    return top_n(clicks, ["user_id", "ad_id", "day"], [F.col("ts_s"), F.col("seq")], cap)


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped clicks per province in 1-hour windows sliding every 5 seconds."""
    passed = passed_clicks(spark, data_dir)
    counts = sliding_window_agg(passed.withColumn("event_time", event_time("ts_s")), "event_time",
                                3600, 5, ["province"])
    return counts.select("window_end", "province", "cnt")


AD_CLICKS_BY_PROVINCE_SQL = """
WITH d AS (SELECT *, CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS day FROM ad_clicks),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY ts_s, seq) AS k FROM d),
p AS (SELECT province, ts_s FROM n WHERE k <= 100),
w AS (SELECT province, ts_s - ts_s % 5 - i * 5 AS ws FROM p, range(0, 720) AS r(i))
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, province, count(*) AS cnt FROM w GROUP BY ws, province
"""


def clicks_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks and distinct ads per user, as a SQL aggregate over the click feed."""
    return spark.sql(
        "SELECT user_id, count(*) AS clicks, count(DISTINCT ad_id) AS ads FROM {clicks} GROUP BY user_id",
        clicks=ad_clicks(spark, data_dir))


CLICKS_PER_USER_SQL = """
SELECT user_id, count(*) AS clicks, count(DISTINCT ad_id) AS ads FROM ad_clicks GROUP BY user_id
"""


def clicks_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click, retract the user's previous count and add the new one.

    The running count per user in arrival order comes from
    ``with_running_totals`` bucketed by ranges of ``seq``, so a bot user's
    clicks are counted in many tasks.
    """
    clicks = ad_clicks(spark, data_dir).select("seq", "user_id")
    counted = with_running_totals(clicks, ["user_id"], [F.col("seq")],
                                  F.floor(F.col("seq") / SEQ_BUCKET_WIDTH), count_col="n")
    changes = F.array(
        F.struct(F.lit("+").alias("op"), F.col("n").alias("cnt")),
        F.when(F.col("n") > 1, F.struct(F.lit("-").alias("op"), (F.col("n") - 1).alias("cnt"))),
    )
    return (counted.select("seq", "user_id", F.explode(F.array_compact(changes)).alias("c"))
                   .select("seq", "c.op", "user_id", "c.cnt"))


CLICKS_CHANGELOG_SQL = """
WITH n AS (SELECT seq, user_id, count(*) OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS n
           FROM ad_clicks)
SELECT seq, '+' AS op, user_id, n AS cnt FROM n
UNION ALL SELECT seq, '-' AS op, user_id, n - 1 AS cnt FROM n WHERE n > 1
"""


def click_quota(spark: SparkSession, data_dir: str, quota: int = 10, expiry_s: int = 10) -> DataFrame:
    """Pass at most ``quota`` clicks per user while the count is fresh; it expires
    ``expiry_s`` after the last accepted click."""
    clicks = ad_clicks(spark, data_dir).select("seq", "user_id", "ts_s", F.lit(True).alias("_offers"), F.lit(False).alias("_clears"))
    routed = accept_offers(clicks, ["user_id"], "ts_s", "seq", "_offers", "_clears", quota, expiry_s)
    return routed.select("seq", "user_id", F.when(F.col("accepted"), "pass").otherwise("drop").alias("route"), F.col("prior").alias("prior_count"))


def province_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks for every (province, hour) from the first to the last hour, zeros included.

    Counts are aggregated per (province, hour) first. The grid is generated
    per province from the global hour range, which a window over the small
    per-province table supplies, then the counts are joined in.
    """
    clicks = ad_clicks(spark, data_dir)
    hour = F.col("ts_s") - F.pmod(F.col("ts_s"), F.lit(3600))
    counts = clicks.groupBy("province", hour.alias("h")).agg(F.count(F.lit(1)).alias("clicks"))
    spans = counts.groupBy("province").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    everywhere = Window.partitionBy()
    bounds = spans.select("province", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi"))
    grid = (bounds.where(F.col("province").isNotNull())
                  .select("province", F.explode(F.sequence("lo", "hi", F.lit(3600))).alias("h")))
    return (grid.join(counts.where(F.col("province").isNotNull()), ["province", "h"], "left")
                .select("province", F.timestamp_seconds("h").alias("hour_start"),
                        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks")))


PROVINCE_HOUR_GRID_SQL = """
WITH b AS (SELECT min(ts_s - ts_s % 3600) AS lo, max(ts_s - ts_s % 3600) AS hi FROM ad_clicks),
h AS (SELECT unnest(range(lo, hi + 1, 3600)) AS h FROM b),
p AS (SELECT DISTINCT province FROM ad_clicks WHERE province IS NOT NULL),
c AS (SELECT province, ts_s - ts_s % 3600 AS h, count(*) AS n FROM ad_clicks GROUP BY 1, 2)
SELECT p.province, make_timestamp(h.h * 1000000) AS hour_start, coalesce(c.n, 0) AS clicks
FROM p CROSS JOIN h LEFT JOIN c ON c.province = p.province AND c.h = h.h
"""


def bot_click_pairs(spark: SparkSession, data_dir: str, threshold: int = 100, size_s: int = 3600,
                    slide_s: int = 300) -> DataFrame:
    """(user, ad) pairs with more than ``threshold`` clicks inside some 1-hour window (sliding every 5 minutes).

    One row per flagged pair: the first window start where it passed the
    threshold, its peak window count and how many windows passed. Counting
    runs through pane counts, so the hot fraud pair costs no more than others.
    """
    clicks = ad_clicks(spark, data_dir).withColumn("event_time", event_time("ts_s"))
    counts = sliding_window_agg(clicks, "event_time", size_s, slide_s, ["user_id", "ad_id"])
    flagged = counts.where(F.col("cnt") > threshold)
    return flagged.groupBy("user_id", "ad_id").agg(
        F.min("window_start").alias("first_window_start"), F.max("cnt").alias("peak_clicks"),
        F.count(F.lit(1)).alias("flagged_windows"))


BOT_CLICK_PAIRS_SQL = """
WITH p AS (SELECT user_id, ad_id, ts_s - ts_s % 300 AS pane FROM ad_clicks),
w AS (SELECT user_id, ad_id, pane - i * 300 AS ws FROM p, range(0, 12) AS r(i)),
c AS (SELECT ws, user_id, ad_id, count(*) AS cnt FROM w GROUP BY ALL HAVING count(*) > 100)
SELECT user_id, ad_id, make_timestamp(min(ws) * 1000000) AS first_window_start, max(cnt) AS peak_clicks,
       count(*) AS flagged_windows
FROM c GROUP BY user_id, ad_id
"""
