"""Jobs over order lifecycle events and payment-provider receipts.

An order's events are ordered by ``ts_s`` then ``seq``. Payments are ``pay``
events with a non-empty ``tx_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import first_per_key, interval_join, window_join
from tidemark.operators.ordered import with_next_match
from tidemark.sources.tables import read_table


def hour_bucket() -> F.Column:
    """Hour of ``ts_s``: splits one order's ordered events over several tasks."""
    return F.floor(F.col("ts_s") / 3600)


def event_order() -> list[F.Column]:
    return [F.col("ts_s"), F.col("seq")]


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay events carrying a transaction id (null and empty ids are the same: none)."""
    events = order_events(spark, data_dir)
    return events.where((F.col("event_type") == "pay") & (F.length(F.col("tx_id")) > 0))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_receipts")


PAY_EVENTS_SQL = "(SELECT * FROM order_events WHERE event_type = 'pay' AND length(tx_id) > 0)"


def order_timeout(spark: SparkSession, data_dir: str, limit_s: int = 900) -> DataFrame:
    """Each create with its first later pay within 15 minutes, or a timeout at create + 15 min."""
    events = order_events(spark, data_dir).select("order_id", "event_type", "ts_s", "seq")
    nxt = with_next_match(events, ["order_id"], event_order(), hour_bucket(), F.col("event_type") == "pay",
                          ["ts_s"], out_col="pay")
    creates = nxt.where(F.col("event_type") == "create")
    paid = F.coalesce((F.col("pay.ts_s") - F.col("ts_s")) < limit_s, F.lit(False))
    return creates.select(
        F.col("seq").alias("create_seq"), "order_id", F.col("ts_s").alias("create_ts"),
        F.when(paid, "paid").otherwise("timeout").alias("status"),
        F.when(paid, F.col("pay.ts_s")).alias("pay_ts"),
        F.when(~paid, F.col("ts_s") + limit_s).alias("timeout_ts"))


ORDER_TIMEOUT_SQL = """
WITH c AS (SELECT * FROM order_events WHERE event_type = 'create'),
p AS (SELECT * FROM order_events WHERE event_type = 'pay'),
m AS (SELECT c.seq, min(p.ts_s) AS pay_ts FROM c JOIN p ON p.order_id = c.order_id
      AND (p.ts_s > c.ts_s OR (p.ts_s = c.ts_s AND p.seq > c.seq)) AND p.ts_s - c.ts_s < 900 GROUP BY c.seq)
SELECT c.seq AS create_seq, c.order_id, c.ts_s AS create_ts,
       CASE WHEN m.pay_ts IS NOT NULL THEN 'paid' ELSE 'timeout' END AS status, m.pay_ts,
       CASE WHEN m.pay_ts IS NULL THEN c.ts_s + 900 END AS timeout_ts
FROM c LEFT JOIN m ON m.seq = c.seq
"""


def order_funnel(spark: SparkSession, data_dir: str, limit_s: int = 10) -> DataFrame:
    """Each create followed through its first modify and then first pay, within 10 s of the create."""
    events = order_events(spark, data_dir).select("order_id", "event_type", "ts_s", "seq")
    order, bucket = event_order(), hour_bucket()
    with_pay = with_next_match(events, ["order_id"], order, bucket, F.col("event_type") == "pay",
                               ["ts_s"], out_col="next_pay", keep_cluster=True)
    staged = with_pay.withColumn("_pay_ts", F.col("next_pay.ts_s")).drop("next_pay")
    with_mod = with_next_match(staged, ["order_id"], order, None, F.col("event_type") == "modify",
                               ["ts_s", "_pay_ts"], out_col="next_mod")
    creates = with_mod.where(F.col("event_type") == "create")
    m_ok = F.coalesce((F.col("next_mod.ts_s") - F.col("ts_s")) < limit_s, F.lit(False))
    p_ok = m_ok & F.coalesce((F.col("next_mod._pay_ts") - F.col("ts_s")) < limit_s, F.lit(False))
    return creates.select(
        F.col("seq").alias("create_seq"), "order_id", F.col("ts_s").alias("create_ts"),
        F.when(m_ok, F.col("next_mod.ts_s")).alias("modify_ts"),
        F.when(p_ok, F.col("next_mod._pay_ts")).alias("pay_ts"),
        F.when(p_ok, "complete").otherwise("timeout").alias("status"),
        F.when(p_ok, "pay").when(m_ok, "modify").otherwise("create").alias("last_step"))


ORDER_FUNNEL_SQL = """
WITH e AS (SELECT * FROM order_events),
c AS (SELECT * FROM e WHERE event_type = 'create'),
m AS (SELECT c.seq AS cseq, arg_min(x.ts_s, (x.ts_s, x.seq)) AS mts, arg_min(x.seq, (x.ts_s, x.seq)) AS mseq
      FROM c JOIN e x ON x.order_id = c.order_id AND x.event_type = 'modify'
       AND (x.ts_s > c.ts_s OR (x.ts_s = c.ts_s AND x.seq > c.seq)) GROUP BY c.seq),
p AS (SELECT m.cseq, min(x.ts_s) AS pts FROM m JOIN e mm ON mm.seq = m.mseq
      JOIN e x ON x.order_id = mm.order_id AND x.event_type = 'pay'
       AND (x.ts_s > mm.ts_s OR (x.ts_s = mm.ts_s AND x.seq > mm.seq)) GROUP BY m.cseq),
j AS (SELECT c.seq, c.order_id, c.ts_s, CASE WHEN m.mts - c.ts_s < 10 THEN m.mts END AS modify_ts,
             CASE WHEN m.mts - c.ts_s < 10 AND p.pts - c.ts_s < 10 THEN p.pts END AS pay_ts
      FROM c LEFT JOIN m ON m.cseq = c.seq LEFT JOIN p ON p.cseq = c.seq)
SELECT seq AS create_seq, order_id, ts_s AS create_ts, modify_ts, pay_ts,
       CASE WHEN pay_ts IS NOT NULL THEN 'complete' ELSE 'timeout' END AS status,
       CASE WHEN pay_ts IS NOT NULL THEN 'pay' WHEN modify_ts IS NOT NULL THEN 'modify' ELSE 'create' END AS last_step
FROM j
"""


def order_status(spark: SparkSession, data_dir: str, limit_s: int = 900) -> DataFrame:
    """One final status per order: paid, paid late, timed out, or paid without a create."""
    events = order_events(spark, data_dir)
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts_s"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts_s"))).alias("pay_ts"))
    c, p = F.col("create_ts"), F.col("pay_ts")
    status = (F.when(c.isNotNull() & p.isNotNull(),
                     F.when(p - c < limit_s, "paid").otherwise("paid_late"))
               .when(c.isNotNull(), "timeout")
               .when(p.isNotNull(), "no_create"))
    return per_order.where(c.isNotNull() | p.isNotNull()).select("order_id", status.alias("status"),
                                                                  "create_ts", "pay_ts")


ORDER_STATUS_SQL = """
WITH o AS (SELECT order_id, min(ts_s) FILTER (WHERE event_type = 'create') AS create_ts,
                  min(ts_s) FILTER (WHERE event_type = 'pay') AS pay_ts FROM order_events GROUP BY order_id)
SELECT order_id,
       CASE WHEN create_ts IS NOT NULL AND pay_ts IS NOT NULL THEN
                 CASE WHEN pay_ts - create_ts < 900 THEN 'paid' ELSE 'paid_late' END
            WHEN create_ts IS NOT NULL THEN 'timeout' ELSE 'no_create' END AS status,
       create_ts, pay_ts
FROM o WHERE create_ts IS NOT NULL OR pay_ts IS NOT NULL
"""


def pay_lookback_join(spark: SparkSession, data_dir: str, lookback_s: int = 600) -> DataFrame:
    """Each payment joined with its order's create and modify events from the 10 minutes before it."""
    events = order_events(spark, data_dir)
    pays = events.where(F.col("event_type") == "pay").select(
        "order_id", F.col("seq").alias("pay_seq"), F.col("ts_s").alias("pay_ts"))
    earlier = events.where(F.col("event_type").isin("create", "modify")).select(
        "order_id", F.col("seq").alias("event_seq"), "event_type", F.col("ts_s").alias("event_ts"))
    joined = interval_join(pays, earlier, ["order_id"], "pay_ts", "event_ts", -lookback_s, 0)
    return joined.select("pay_seq", "event_seq", "order_id", "event_type", "pay_ts", "event_ts")


PAY_LOOKBACK_JOIN_SQL = """
SELECT p.seq AS pay_seq, e.seq AS event_seq, p.order_id, e.event_type, p.ts_s AS pay_ts, e.ts_s AS event_ts
FROM order_events p JOIN order_events e ON e.order_id = p.order_id
WHERE p.event_type = 'pay' AND e.event_type IN ('create', 'modify') AND e.ts_s - p.ts_s BETWEEN -600 AND 0
"""


def _pays_and_receipts(spark, data_dir):
    pays = payments(spark, data_dir).select(
        "tx_id", "order_id", F.col("seq").alias("pay_seq"), F.col("ts_s").alias("pay_ts"))
    recs = receipts(spark, data_dir).select(
        "tx_id", "pay_channel", F.col("seq").alias("receipt_seq"), F.col("ts_s").alias("receipt_ts"))
    return pays, recs


PAIR_COLUMNS = ["pay_seq", "receipt_seq", "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]


def payment_interval_join(spark: SparkSession, data_dir: str, lower_s: int = -5, upper_s: int = 10) -> DataFrame:
    """Every payment with every receipt of its transaction from 5 s before to 10 s after it."""
    pays, recs = _pays_and_receipts(spark, data_dir)
    return interval_join(pays, recs, ["tx_id"], "pay_ts", "receipt_ts", lower_s, upper_s).select(*PAIR_COLUMNS)


PAYMENT_INTERVAL_JOIN_SQL = f"""
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, p.order_id, p.ts_s AS pay_ts, r.ts_s AS receipt_ts, r.pay_channel
FROM {PAY_EVENTS_SQL} p JOIN pay_receipts r ON r.tx_id = p.tx_id WHERE r.ts_s - p.ts_s BETWEEN -5 AND 10
"""


def payment_receipt_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with every receipt of the same transaction, no time condition."""
    pays, recs = _pays_and_receipts(spark, data_dir)
    return pays.join(recs, "tx_id").select(*PAIR_COLUMNS)


PAYMENT_RECEIPT_EQUI_JOIN_SQL = f"""
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, p.order_id, p.ts_s AS pay_ts, r.ts_s AS receipt_ts, r.pay_channel
FROM {PAY_EVENTS_SQL} p JOIN pay_receipts r ON r.tx_id = p.tx_id
"""


def payment_window_join(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Payments and receipts of the same transaction inside the same 5-second window."""
    pays, recs = _pays_and_receipts(spark, data_dir)
    joined = window_join(pays.withColumnRenamed("pay_ts", "_pt"), recs.withColumnRenamed("receipt_ts", "_rt"),
                         ["tx_id"], "_pt", "_rt", size_s, window_col="_ws")
    return joined.select(F.timestamp_seconds("_ws").alias("window_start"), "tx_id", "pay_seq", "receipt_seq")


PAYMENT_WINDOW_JOIN_SQL = f"""
SELECT make_timestamp((p.ts_s - p.ts_s % 5) * 1000000) AS window_start, p.tx_id, p.seq AS pay_seq, r.seq AS receipt_seq
FROM {PAY_EVENTS_SQL} p JOIN pay_receipts r ON r.tx_id = p.tx_id AND r.ts_s - r.ts_s % 5 = p.ts_s - p.ts_s % 5
"""


def payment_reconcile(spark: SparkSession, data_dir: str, before_s: int = 3, after_s: int = 5) -> DataFrame:
    """Payments reconciled with receipts per transaction: matched, payment-only, receipt-only.

    Each side keeps its first row per transaction (by time, then arrival).
    A pair matches when the receipt lies in ``[pay - 3 s, pay + 5 s]``;
    otherwise each present side is reported alone.
    """
    pays, recs = _pays_and_receipts(spark, data_dir)
    p1 = first_per_key(pays, ["tx_id"], [F.col("pay_ts"), F.col("pay_seq")], ["order_id", "pay_ts"], "p")
    r1 = first_per_key(recs, ["tx_id"], [F.col("receipt_ts"), F.col("receipt_seq")], ["pay_channel", "receipt_ts"], "r")
    both = p1.join(r1, "tx_id", "full_outer")
    diff = F.col("r.receipt_ts") - F.col("p.pay_ts")
    matched = F.coalesce((diff >= -before_s) & (diff <= after_s), F.lit(False))
    pay_row = F.struct(F.lit("single_pay").alias("status"), F.col("p.order_id").alias("order_id"),
                       F.col("p.pay_ts").alias("pay_ts"), F.lit(None).cast("long").alias("receipt_ts"),
                       F.lit(None).cast("string").alias("pay_channel"))
    rec_row = F.struct(F.lit("single_receipt").alias("status"), F.lit(None).cast("long").alias("order_id"),
                       F.lit(None).cast("long").alias("pay_ts"), F.col("r.receipt_ts").alias("receipt_ts"),
                       F.col("r.pay_channel").alias("pay_channel"))
    match_row = F.struct(F.lit("matched").alias("status"), F.col("p.order_id").alias("order_id"),
                         F.col("p.pay_ts").alias("pay_ts"), F.col("r.receipt_ts").alias("receipt_ts"),
                         F.col("r.pay_channel").alias("pay_channel"))
    rows = F.when(matched, F.array(match_row)).otherwise(F.array_compact(F.array(
        F.when(F.col("p").isNotNull(), pay_row), F.when(F.col("r").isNotNull(), rec_row))))
    return both.select("tx_id", F.explode(rows).alias("o")).select(
        "tx_id", "o.status", "o.order_id", "o.pay_ts", "o.receipt_ts", "o.pay_channel")


PAYMENT_RECONCILE_SQL = f"""
WITH p AS (SELECT tx_id, arg_min(order_id, (ts_s, seq)) AS order_id, min(ts_s) AS pay_ts FROM {PAY_EVENTS_SQL} GROUP BY tx_id),
r AS (SELECT tx_id, arg_min(pay_channel, (ts_s, seq)) AS pay_channel, min(ts_s) AS receipt_ts FROM pay_receipts GROUP BY tx_id),
j AS (SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.pay_ts, r.receipt_ts, r.pay_channel,
             (p.tx_id IS NOT NULL AND r.tx_id IS NOT NULL AND r.receipt_ts - p.pay_ts BETWEEN -3 AND 5) AS m,
             p.tx_id IS NOT NULL AS hp, r.tx_id IS NOT NULL AS hr
      FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id)
SELECT tx_id, 'matched' AS status, order_id, pay_ts, receipt_ts, pay_channel FROM j WHERE m
UNION ALL SELECT tx_id, 'single_pay', order_id, pay_ts, NULL::BIGINT, NULL::VARCHAR FROM j WHERE NOT m AND hp
UNION ALL SELECT tx_id, 'single_receipt', NULL::BIGINT, NULL::BIGINT, receipt_ts, pay_channel FROM j WHERE NOT m AND hr
"""


def receipt_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of one key-value set per payment channel: the distinct transaction ids."""
    recs = receipts(spark, data_dir)
    return recs.select(F.concat(F.lit("receipts:"), F.col("pay_channel")).alias("set_key"),
                       F.col("tx_id").alias("member")).distinct()


RECEIPT_CHANNEL_SETS_SQL = """
SELECT DISTINCT 'receipts:' || pay_channel AS set_key, tx_id AS member FROM pay_receipts
"""


def order_events_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order events as delivered to a relational table: one row per ``seq``."""
    return order_events(spark, data_dir).select("seq", "order_id", "event_type", "tx_id", "ts_s")


ORDER_EVENTS_EXACTLY_ONCE_SQL = """
SELECT seq, order_id, event_type, tx_id, ts_s FROM order_events
"""


def order_pay_conversion(spark: SparkSession, data_dir: str, limit_s: int = 900) -> DataFrame:
    """Per hour of order creation: orders created, orders paid within ``limit_s`` of their create, and the share.

    An order's create time is its earliest ``create`` event; it converts when
    any ``pay`` event of the order falls in ``[create, create + limit_s)``.
    Creates reduce to one row per order before pays are joined to them.
    """
    events = order_events(spark, data_dir).select("order_id", "event_type", "ts_s")
    created = (events.where(F.col("event_type") == "create")
                     .groupBy("order_id").agg(F.min("ts_s").alias("created_s")))
    pays = events.where(F.col("event_type") == "pay").select("order_id", F.col("ts_s").alias("pay_s"))
    # One row per order on the create side, so a hot order's pays only stream past it.
    in_time = (F.col("pay_s") >= F.col("created_s")) & (F.col("pay_s") < F.col("created_s") + F.lit(limit_s))
    converted = pays.join(created, "order_id").where(in_time).select("order_id").distinct() \
                    .withColumn("_paid", F.lit(True))
    hour = F.timestamp_seconds(F.col("created_s") - F.pmod(F.col("created_s"), F.lit(3600)))
    per_hour = created.join(converted, "order_id", "left").groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("created"), F.count("_paid").alias("paid_in_time"))
    return per_hour.withColumn("conversion", F.col("paid_in_time") / F.col("created"))


ORDER_PAY_CONVERSION_SQL = """
WITH c AS (SELECT order_id, min(ts_s) AS c FROM order_events WHERE event_type = 'create' GROUP BY order_id),
p AS (SELECT DISTINCT c.order_id FROM c JOIN order_events e
        ON e.order_id = c.order_id AND e.event_type = 'pay' AND e.ts_s >= c.c AND e.ts_s < c.c + 900)
SELECT make_timestamp((c.c - c.c % 3600) * 1000000) AS hour_start, count(*) AS created,
       count(p.order_id) AS paid_in_time, count(p.order_id) / count(*) AS conversion
FROM c LEFT JOIN p USING (order_id) GROUP BY 1
"""


def receipt_latency_stats(spark: SparkSession, data_dir: str, within_s: int = 8) -> DataFrame:
    """Per payment channel and hour of payment: receipts, their delay after the payment, and the share on time.

    A receipt's delay is its ``ts_s`` minus the first payment of its
    transaction (receipts of transactions nobody paid are left out). Re-sent
    receipts count as receipts. ``on_time`` is the share with a delay of at
    most ``within_s`` seconds.
    """
    first_pay = payments(spark, data_dir).groupBy("tx_id").agg(F.min("ts_s").alias("pay_ts"))
    joined = receipts(spark, data_dir).select("tx_id", "pay_channel", "ts_s").join(first_pay, "tx_id")
    delay = F.col("ts_s") - F.col("pay_ts")
    hour = F.timestamp_seconds(F.col("pay_ts") - F.pmod(F.col("pay_ts"), F.lit(3600)))
    stats = joined.groupBy("pay_channel", hour.alias("pay_hour")).agg(
        F.count(F.lit(1)).alias("receipts"), F.min(delay).alias("min_delay_s"), F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"), F.count(F.when(delay <= within_s, True)).alias("_on"))
    return stats.withColumn("on_time", F.col("_on") / F.col("receipts")).drop("_on")


RECEIPT_LATENCY_STATS_SQL = f"""
WITH p AS (SELECT tx_id, min(ts_s) AS pay_ts FROM {PAY_EVENTS_SQL} GROUP BY tx_id),
j AS (SELECT r.pay_channel, r.ts_s - p.pay_ts AS d, p.pay_ts FROM pay_receipts r JOIN p USING (tx_id))
SELECT pay_channel, make_timestamp((pay_ts - pay_ts % 3600) * 1000000) AS pay_hour, count(*) AS receipts,
       min(d) AS min_delay_s, avg(d) AS avg_delay_s, max(d) AS max_delay_s,
       count(*) FILTER (WHERE d <= 8) / count(*) AS on_time
FROM j GROUP BY 1, 2
"""


def receipt_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 95th and 99th percentiles of the delay of receipts after the first payment, per channel and day of payment.

    Each group is a quantile summary of fixed size that merges across tasks; ranks are off by at most ``1 / accuracy`` of the group.
    """
    first_pay = payments(spark, data_dir).groupBy("tx_id").agg(F.min("ts_s").alias("pay_ts"))
    joined = receipts(spark, data_dir).select("tx_id", "pay_channel", "ts_s").join(first_pay, "tx_id")
    day = F.date_from_unix_date(F.floor(F.col("pay_ts") / 86400).cast("int"))
    stats = joined.groupBy("pay_channel", day.alias("pay_day")).agg(
        F.count("*").alias("receipts"), F.percentile_approx(F.col("ts_s") - F.col("pay_ts"), [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return stats.select("pay_channel", "pay_day", "receipts", *[F.get("_p", i).alias(c) for i, c in enumerate(("p50", "p95", "p99"))])
