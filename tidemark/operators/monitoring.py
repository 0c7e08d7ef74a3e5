"""Stateful monitoring of readings per key: jumps, rises, deviations, quotas.

Readings are ordered per key by ``(time, tie)``; every operator takes the
column names as parameters and a ``bucket`` column (non-decreasing along the
order, e.g. the hour) that lets ``tidemark.operators.ordered`` spread a hot
key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_next_match, with_previous, with_running_totals
from tidemark.operators.runs import accept_offers


def jump_alerts(readings: DataFrame, key: str, ts: str, tie: str, value: str, bucket: Column,
                threshold: float = 10.0) -> DataFrame:
    """Readings that differ from the key's previous reading by more than ``threshold``.

    Adds ``prev_<value>``; the key's first reading is never compared.
    """
    prev = with_previous(readings, [key], [F.col(ts), F.col(tie)], bucket, [value], k=1)
    return (prev.withColumnRenamed(f"prev1_{value}", f"prev_{value}")
                .where(F.abs(F.col(value) - F.col(f"prev_{value}")) > F.lit(threshold)))


def mean_deviation_alerts(readings: DataFrame, key: str, ts: str, tie: str, value: str, bucket: Column,
                          threshold: float = 5.0) -> DataFrame:
    """Readings more than ``threshold`` above (``high``) or below (``low``) the mean of all
    earlier readings of the key, flagged ones included. Adds ``prior_mean`` and ``label``."""
    totals = with_running_totals(readings, [key], [F.col(ts), F.col(tie)], bucket,
                                 {"_prior_sum": F.col(value)}, count_col="_prior_n", include_current=False)
    mean = F.col("_prior_sum") / F.col("_prior_n")
    labelled = (totals.where(F.col("_prior_n") > 0)
                      .withColumn("prior_mean", mean)
                      .withColumn("label", F.when(F.col(value) > F.col("prior_mean") + F.lit(threshold), "high")
                                            .when(F.col(value) < F.col("prior_mean") - F.lit(threshold), "low")))
    return labelled.where(F.col("label").isNotNull()).drop("_prior_sum", "_prior_n")


def moving_average(readings: DataFrame, key: str, ts: str, tie: str, value: str, bucket: Column,
                   preceding: int = 2) -> DataFrame:
    """Count and mean over each reading and up to ``preceding`` readings before it."""
    prev = with_previous(readings, [key], [F.col(ts), F.col(tie)], bucket, [value], k=preceding)
    # Oldest first, as plain column arithmetic (stays in generated code); a missing row adds 0.0.
    frame = [F.col(f"prev{j}_{value}") for j in range(preceding, 0, -1)] + [F.col(value)]
    n_rows = sum((c.isNotNull().cast("int") for c in frame[1:]), frame[0].isNotNull().cast("int"))
    total = F.lit(0.0)
    for c in frame:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    return (prev.withColumn("n_rows", n_rows)
                .withColumn("avg_" + value, F.try_divide(total, F.col("n_rows")))
                .drop(*[f"prev{j}_{value}" for j in range(1, preceding + 1)]))


def count_window_max(readings: DataFrame, key: str, ts: str, tie: str, value: str, bucket: Column,
                     size: int = 10, every: int = 2) -> DataFrame:
    """On every ``every``-th reading of a key, the maximum over its last ``size`` readings.

    Adds ``reading_no``, ``readings`` (how many of the last ``size`` exist) and ``max_<value>``.
    """
    order = [F.col(ts), F.col(tie)]
    numbered = with_running_totals(readings, [key], order, bucket, count_col="reading_no", keep_cluster=True)
    prev = with_previous(numbered, [key], order, None, [value], k=size - 1)
    frame = F.array(F.col(value), *[F.col(f"prev{j}_{value}") for j in range(1, size)])
    return (prev.where(F.pmod(F.col("reading_no"), F.lit(every)) == 0)
                .withColumn("readings", F.least(F.col("reading_no"), F.lit(size)).cast("int"))
                .withColumn("max_" + value, F.array_max(frame))
                .drop(*[f"prev{j}_{value}" for j in range(1, size)]))


def expiring_sum(readings: DataFrame, key: str, ts: str, tie: str, value: str,
                 write_every: int = 10, ttl: int = 5) -> DataFrame:
    """Emit stored sum + reading; store the total when ``ts % write_every == 0``;
    a stored sum expires ``ttl`` seconds after its write.

    With ``ttl <= write_every`` a stored sum can only be seen by readings of
    the same ``write_every`` bucket, so the rule is a window per (key,
    bucket): writes at the bucket's first second accumulate in order, and
    later readings in ``[bucket, bucket + ttl)`` add their total.
    """
    if ttl > write_every:
        raise ValueError("expiring_sum needs ttl <= write_every")
    t = F.col(ts)
    b = t - F.pmod(t, F.lit(write_every))
    is_write = F.pmod(t, F.lit(write_every)) == 0
    w = (Window.partitionBy(key, "_b").orderBy(F.col(ts), F.col(tie))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = readings.withColumn("_b", b).withColumn(
        "_ws", F.sum(F.when(is_write, F.col(value))).over(w))
    total = (F.when(is_write, F.col("_ws"))
              .when((t < F.col("_b") + F.lit(ttl)) & F.col("_ws").isNotNull(), F.col(value) + F.col("_ws"))
              .otherwise(F.col(value)))
    return staged.withColumn("total", total).drop("_b", "_ws")


def periodic_running_max(readings: DataFrame, key: str, ts: str, value: str, period_s: int = 10) -> DataFrame:
    """At the end of each period with data, the key's maximum so far.

    The per-period maximum is aggregated first; the running maximum then
    runs over at most one row per period and key.
    """
    t = F.col(ts)
    per = (readings.groupBy(key, (t - F.pmod(t, F.lit(period_s)) + F.lit(period_s)).alias("_end"))
                   .agg(F.max(value).alias("_m")))
    w = Window.partitionBy(key).orderBy("_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(key, F.timestamp_seconds("_end").alias("period_end"), F.max("_m").over(w).alias("running_max"))


def rise_alerts(readings: DataFrame, key: str, ts: str, tie: str, value: str, bucket: Column, hold_s: int = 10) -> DataFrame:
    """Alert when a key's value rises and does not fall within ``hold_s``.

    Rule per reading in order: a pending deadline at or before the reading's
    time fires first; then a rise with no deadline pending sets one at
    ``time + hold_s``, a fall clears it and an equal value changes nothing.
    A deadline still pending after the last reading fires.

    So a rise is accepted where none is pending, and its deadline fires unless the next fall
    comes before it. Output: ``key, rise_ts, alert_ts``.
    """
    order = [F.col(ts), F.col(tie)]
    prev = with_previous(readings, [key], order, bucket, [value], k=1, keep_cluster=True)
    moved = prev.withColumns({"_rises": F.coalesce(F.col(value) > F.col(f"prev1_{value}"), F.lit(False)),
                              "_falls": F.coalesce(F.col(value) < F.col(f"prev1_{value}"), F.lit(False))})
    until = with_next_match(moved, [key], order, None, F.col("_falls"), [ts], out_col="_fall")
    alert = F.col(ts) + F.lit(int(hold_s))
    # A rise whose fall comes in time only holds off others before that fall, which don't alert either.
    fall_ts = F.col(f"_fall.{ts}")
    held = until.where(F.col("_rises") & (fall_ts.isNull() | (fall_ts >= alert))).select(key, ts, tie, "_rises", "_falls")
    rises = accept_offers(held, [key], ts, tie, "_rises", "_falls", 1, int(hold_s)).where("accepted")
    return rises.select(key, F.col(ts).alias("rise_ts"), alert.alias("alert_ts"))
