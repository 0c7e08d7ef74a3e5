"""Jobs over the app marketing funnel feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_next_match
from tidemark.operators.windows import event_time, sliding_window_agg
from tidemark.plans.clicks import CLICK_BLACKLIST_SQL, passed_clicks
from tidemark.sources.tables import read_table


def channel_marketing(spark: SparkSession, data_dir: str, size_s: int = 3600, slide_s: int = 5) -> DataFrame:
    """Funnel actions per channel and behaviour in 1-hour windows sliding every 5 seconds.

    Uninstalls are excluded. Each row falls in 720 windows; the pane-based
    sliding aggregate counts panes once and never expands raw rows.
    """
    actions = (read_table(spark, data_dir, "app_marketing")
               .where(~F.coalesce(F.col("behavior") == "UNINSTALL", F.lit(False)))
               .withColumn("event_time", event_time("ts_ms", "ms")))
    counts = sliding_window_agg(actions, "event_time", size_s, slide_s, ["channel", "behavior"])
    return counts.select("window_start", "window_end", "channel", "behavior", "cnt")


CHANNEL_MARKETING_SQL = """
WITH a AS (SELECT channel, behavior, ts_ms - ts_ms % 5000 AS pane FROM app_marketing
           WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
p AS (SELECT channel, behavior, pane, count(*) AS n FROM a GROUP BY ALL),
w AS (SELECT channel, behavior, pane - i * 5000 AS ws, n FROM p, range(0, 720) AS r(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       channel, behavior, sum(n)::BIGINT AS cnt
FROM w GROUP BY ALL
"""


def credited_purchases(spark: SparkSession, data_dir: str, within_s: int = 86_400) -> DataFrame:
    """Every purchase with the buyer's last clean ad click in the ``within_s`` seconds before it; null ``ad_id`` where there is none.

    Clicks and purchases of a user form one timeline, cut into hours, in which each purchase looks back for the nearest click. So a busy
    user's rows spread over tasks, and no purchase meets more than one click.
    """
    clicks = passed_clicks(spark, data_dir).select("user_id", "ts_s", F.lit(0).alias("_kind"), "seq", "ad_id", F.lit(None).cast("long").alias("item_id"))
    buys = read_table(spark, data_dir, "user_behavior").where(F.col("behavior") == "buy").select(
        "user_id", "ts_s", F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("seq"), F.lit(None).cast("long").alias("ad_id"), "item_id")
    backwards = [-F.col("ts_s"), -F.col("_kind"), -F.col("seq")]
    hour = -F.floor(F.col("ts_s") / 3600)
    met = with_next_match(clicks.unionByName(buys), ["user_id"], backwards, hour, F.col("_kind") == 0, ["ad_id", "seq", "ts_s"], out_col="_click")
    recent = F.col("ts_s") - F.col("_click.ts_s") <= within_s
    return met.where(F.col("_kind") == 1).select("user_id", "item_id", F.col("ts_s").alias("buy_ts"), F.when(recent, F.col("_click.ad_id")).alias("ad_id"),
                                                 F.when(recent, F.col("_click.seq")).alias("click_seq"))


def ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad its clean clicks, the purchases credited to them and their buyers."""
    clicks = passed_clicks(spark, data_dir).groupBy("ad_id").agg(F.count("*").alias("clicks"))
    by_buyer = credited_purchases(spark, data_dir).where("ad_id is not null").groupBy("ad_id", "user_id").agg(F.count("*").alias("n"))
    credited = by_buyer.groupBy("ad_id").agg(F.sum("n").alias("purchases"), F.count("*").alias("buyers"))
    return clicks.join(credited, "ad_id", "left").select("ad_id", "clicks", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("purchases", "buyers")])


AD_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT a.ad_id, a.user_id, a.ts_s, a.seq FROM ad_clicks a JOIN ({CLICK_BLACKLIST_SQL}) r USING (seq) WHERE r.route = 'pass'),
b AS (SELECT row_number() OVER () AS id, user_id, ts_s FROM user_behavior WHERE behavior = 'buy'),
m AS (SELECT b.id, any_value(b.user_id) AS user_id, arg_max(c.ad_id, (c.ts_s, c.seq)) AS ad_id
      FROM b JOIN c ON c.user_id = b.user_id AND b.ts_s - c.ts_s BETWEEN 0 AND 86400 GROUP BY b.id),
p AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM m GROUP BY ad_id)
SELECT ad_id, k.clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id) k LEFT JOIN p USING (ad_id)
"""
