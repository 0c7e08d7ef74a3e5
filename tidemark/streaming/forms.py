"""The batch jobs that run live by ``closing``: when their results close and how far back these reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans import behavior, clicks, customers, marketing, oil, orders, sensors, weblog
from tidemark.streaming.closing import LiveForm

MINUTE, HOUR, DAY = 60, 3600, 86_400


def distinct_visitors(views: DataFrame) -> DataFrame:
    """One page view for each visitor and hour."""
    return views.where(F.col("behavior") == "pv").withColumn("_hour", F.floor(F.col("_at") / HOUR)) \
                .dropDuplicates(["user_id", "_hour"]).drop("_hour")


def page_views_only(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("behavior") == "pv")


WINDOW_END = "unix_seconds(window_end)"
LATER_SIDE = "greatest(pay_ts, receipt_ts) + 1"
# A payment waits 5 seconds for its receipt, a receipt 3 seconds for its payment.
RECONCILED = f"CASE status WHEN 'single_pay' THEN pay_ts + 6 WHEN 'single_receipt' THEN receipt_ts + 4 ELSE {LATER_SIDE} END"
# An order without a payment, or without a create, waits four hours for it.
FINAL_STATUS = (f"CASE WHEN status IN ('timeout', 'no_create') THEN coalesce(create_ts, pay_ts) + {4 * HOUR} "
                "ELSE greatest(create_ts, pay_ts) + 1 END")
# Local days end at 16:00 UTC.
LOCAL_DAY_END = f"unix_date(day) * {DAY}L + {16 * HOUR}"

CLOSING_FORMS = {
    "payment_reconcile": LiveForm(orders.payment_reconcile, ("order_events", "pay_receipts"), RECONCILED, 6 * HOUR, 30 * MINUTE, route="status"),
    "payment_interval_join": LiveForm(orders.payment_interval_join, ("order_events", "pay_receipts"), LATER_SIDE, MINUTE, 30 * MINUTE),
    "order_funnel": LiveForm(orders.order_funnel, ("order_events",), "create_ts + 10", MINUTE, 30 * MINUTE, route="status"),
    "order_status": LiveForm(orders.order_status, ("order_events",), FINAL_STATUS, 8 * HOUR, 30 * MINUTE, route="status"),
    "page_views": LiveForm(behavior.page_views, ("user_behavior",), WINDOW_END, HOUR, HOUR, compact=page_views_only),
    "unique_visitors": LiveForm(behavior.unique_visitors, ("user_behavior",), WINDOW_END, HOUR, HOUR, compact=distinct_visitors),
    "unique_visitors_bitmap": LiveForm(behavior.unique_visitors_bitmap, ("user_behavior",), WINDOW_END, HOUR, HOUR, compact=distinct_visitors),
    "channel_marketing": LiveForm(marketing.channel_marketing, ("app_marketing",), WINDOW_END, HOUR, 10 * MINUTE),
    # A cap counts from local midnight on.
    "ad_clicks_by_province": LiveForm(clicks.ad_clicks_by_province, ("ad_clicks",), WINDOW_END, DAY + HOUR, HOUR),
    "minute_method_counts": LiveForm(weblog.method_windows, ("web_log",), WINDOW_END, MINUTE, 30 * MINUTE),
    # A line may count up to 663 s behind the newest one: 10 minutes of window, 1 of lateness, 3 s of delay.
    "hot_pages": LiveForm(weblog.hot_pages, ("web_log",), WINDOW_END, 11 * MINUTE, 663),
    "sensor_daily_average": LiveForm(sensors.sensor_daily_average, ("sensor_lines",), LOCAL_DAY_END, DAY, 20 * MINUTE),
    # The two readings before a reading may come from the days before it.
    "oil_growth_alert": LiveForm(oil.timed_growth_alerts, ("oil_lines",), "unix_seconds(trigger_ts) + 1", 3 * DAY, HOUR, hidden=("trigger_ts",)),
    "rule_enrich": LiveForm(customers.timed_rule_enrich, ("customer_msgs",), "unix_seconds(msg_ts) + 1", MINUTE, MINUTE,
                            tables=("rule_versions",), hidden=("msg_ts",)),
    # Messages from before the first rule are held until it is in effect.
    "deferred_enrich": LiveForm(customers.timed_deferred_enrich, ("customer_msgs",), "unix_seconds(enriched_at) + 1", DAY, MINUTE,
                                tables=("rule_versions",), hidden=("enriched_at",)),
}
