"""Reports that bring several feeds or alerts together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.windows import event_time, session_window_agg
from tidemark.plans import sensors
from tidemark.plans.clicks import CLICK_BLACKLIST_SQL, local_day, passed_clicks
from tidemark.plans.logins import login_events
from tidemark.plans.orders import ORDER_STATUS_SQL, PAYMENT_RECONCILE_SQL, order_status, payment_reconcile
from tidemark.sources.tables import read_table


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, True))


def sensor_incidents(spark: SparkSession, data_dir: str, gap_s: int = 1800) -> DataFrame:
    """One case per sensor and series of temperature alerts, of any kind, with at most 30 minutes between them."""
    kinds = {"jumps": (sensors.temperature_jump_alert, "ts_s"), "rises": (sensors.temperature_rise_alert, "alert_ts"),
             "deviations": (sensors.mean_deviation_alert, "ts_s")}
    alerts = reduce(DataFrame.unionAll, (
        job(spark, data_dir).select("sensor_id", F.col(at).cast("long").alias("ts_s"), F.lit(kind).alias("kind")) for kind, (job, at) in kinds.items()))
    cases = session_window_agg(alerts.withColumn("event_time", event_time("ts_s")), "event_time", gap_s, ["sensor_id"],
                               [_count(F.col("kind") == kind).alias(kind) for kind in kinds])
    return cases.select("sensor_id", F.unix_seconds("session_start").alias("started_ts"),
                        (F.unix_seconds("session_end") - gap_s).alias("ended_ts"), *kinds)


def install_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition channel, the share of installs that are still kept after each day (Kaplan-Meier).

    A user's first install counts. One that is not removed counts as watched up to the feed's last action only, so recent
    installs neither raise nor lower the share of days that they have not lived yet.
    """
    actions = read_table(spark, data_dir, "app_marketing").where(F.col("user_id").isNotNull())
    last = read_table(spark, data_dir, "app_marketing").agg(F.max("ts_ms")).first()[0]
    installs = (actions.where(F.col("behavior") == "INSTALL").groupBy("user_id")
                       .agg(F.min(F.struct("ts_ms", F.col("channel").isNull().alias("unknown"), "channel")).alias("first"))
                       .select("user_id", F.col("first.ts_ms").alias("installed"), F.col("first.channel").alias("channel")))
    removals = actions.where(F.col("behavior") == "UNINSTALL").select("user_id", F.col("ts_ms").alias("removed"))
    later = removals.join(installs.select("user_id", "installed"), "user_id").where(F.col("removed") > F.col("installed"))
    kept = installs.join(later.groupBy("user_id").agg(F.min("removed").alias("removed")), "user_id", "left")
    age = F.floor((F.coalesce("removed", F.lit(last)) - F.col("installed")) / 86_400_000).cast("int")
    by_age = kept.groupBy("channel", age.alias("day")).agg(F.count("*").alias("ended"), F.count("removed").alias("removed"))
    # From here on there is one row per channel and day.
    days = by_age.groupBy("channel").agg(F.max("day").alias("oldest")).select("channel", F.explode(F.sequence(F.lit(0), "oldest")).alias("day"))
    none = F.lit(0).cast("long")
    dense = (days.select("channel", "day", none.alias("ended"), none.alias("removed")).unionByName(by_age)
                 .groupBy("channel", "day").agg(F.sum("ended").alias("ended"), F.sum("removed").alias("removed")))
    by_day = Window.partitionBy("channel").orderBy("day")
    at_risk = dense.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    share = F.product(1 - F.col("removed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.select("channel", "day", "at_risk", "removed", share.alias("kept_share"))


INSTALL_SURVIVAL_SQL = """
WITH i AS (SELECT user_id, min(ts_ms) AS t, arg_min(coalesce(channel, ''), (ts_ms, channel IS NULL, coalesce(channel, ''))) AS c,
                  arg_min(channel IS NULL, (ts_ms, channel IS NULL, coalesce(channel, ''))) AS unknown
           FROM app_marketing WHERE behavior = 'INSTALL' AND user_id IS NOT NULL GROUP BY user_id),
u AS (SELECT i.user_id, min(a.ts_ms) AS gone FROM i JOIN app_marketing a
      ON a.user_id = i.user_id AND a.behavior = 'UNINSTALL' AND a.ts_ms > i.t GROUP BY i.user_id),
k AS (SELECT CASE WHEN NOT unknown THEN c END AS channel, gone,
             (coalesce(gone, (SELECT max(ts_ms) FROM app_marketing)) - t) // 86400000 AS age FROM i LEFT JOIN u USING (user_id)),
d AS (SELECT channel, unnest(range(0, max(age) + 1)) AS day FROM k GROUP BY channel),
r AS (SELECT d.channel, d.day, count(*) FILTER (WHERE age >= day) AS at_risk, count(gone) FILTER (WHERE age = day) AS removed
      FROM d JOIN k ON k.channel IS NOT DISTINCT FROM d.channel GROUP BY ALL)
SELECT channel, CAST(day AS INTEGER) AS day, at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY channel ORDER BY day) AS kept_share
FROM r
"""


def shop_daily_report(spark: SparkSession, data_dir: str, offset_s: int = 8 * 3600) -> DataFrame:
    """One row per local day (UTC+8): traffic, purchases, clean ad clicks, orders, unconfirmed payments and failed logins."""
    def per_day(rows: DataFrame, ts: str, **figures: Column) -> DataFrame:
        return rows.groupBy(local_day(ts, offset_s).alias("day")).agg(
            *[figure.alias(name) for name, figure in figures.items()])

    actions = read_table(spark, data_dir, "user_behavior").where(F.col("behavior").isin("pv", "buy"))
    # Counted per user first, so that distinct users need no second pass over all rows.
    by_user = actions.groupBy("user_id", (F.floor((F.col("ts_s") + offset_s) / 86400) * 86400 - offset_s).alias("ts_s")).agg(
        _count(F.col("behavior") == "pv").alias("views"), _count(F.col("behavior") == "buy").alias("buys"))
    parts = [
        per_day(by_user, "ts_s", page_views=F.sum("views"), visitors=F.count(F.when(F.col("views") > 0, F.col("user_id"))), purchases=F.sum("buys")),
        per_day(passed_clicks(spark, data_dir), "ts_s", ad_clicks=F.count("*")),
        per_day(order_status(spark, data_dir).where("create_ts is not null"), "create_ts",
                orders_created=F.count("*"), orders_paid=_count(F.col("status") == "paid")),
        per_day(payment_reconcile(spark, data_dir).where("status = 'single_pay'"), "pay_ts", payments_unconfirmed=F.count("*")),
        per_day(login_events(spark, data_dir).where("event_type = 'fail'"), "ts_s", failed_logins=F.count("*")),
    ]
    figures = [c for part in parts for c in part.columns if c != "day"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in figures])


SHOP_DAILY_REPORT_SQL = f"""
WITH e AS (
  SELECT ts_s, CASE behavior WHEN 'pv' THEN 'view' ELSE 'buy' END AS kind, user_id FROM user_behavior WHERE behavior IN ('pv', 'buy')
  UNION ALL SELECT a.ts_s, 'click', NULL FROM ad_clicks a JOIN ({CLICK_BLACKLIST_SQL}) r USING (seq) WHERE r.route = 'pass'
  UNION ALL SELECT create_ts, CASE status WHEN 'paid' THEN 'paid' ELSE 'unpaid' END, NULL FROM ({ORDER_STATUS_SQL}) WHERE create_ts IS NOT NULL
  UNION ALL SELECT pay_ts, 'unconfirmed', NULL FROM ({PAYMENT_RECONCILE_SQL}) WHERE status = 'single_pay'
  UNION ALL SELECT ts_s, 'fail', NULL FROM login_events WHERE event_type = 'fail')
SELECT CAST(to_timestamp(ts_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'view') AS page_views, count(DISTINCT user_id) FILTER (WHERE kind = 'view') AS visitors,
       count(*) FILTER (WHERE kind = 'buy') AS purchases, count(*) FILTER (WHERE kind = 'click') AS ad_clicks,
       count(*) FILTER (WHERE kind IN ('paid', 'unpaid')) AS orders_created, count(*) FILTER (WHERE kind = 'paid') AS orders_paid,
       count(*) FILTER (WHERE kind = 'unconfirmed') AS payments_unconfirmed, count(*) FILTER (WHERE kind = 'fail') AS failed_logins
FROM e GROUP BY 1
"""
