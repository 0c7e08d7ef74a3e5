"""Late-data routing by an arrival-order watermark.

A stream processor's watermark at a row is the largest event time seen
before the row arrived, minus a bound. Replaying that on a table needs a
running maximum in arrival order, which done naively is one global sort in a
single task. Here it is split in levels: a running maximum inside each arrival
bucket, one over the buckets of each group of buckets, and one over the groups.
No task orders more than a group's buckets, however long the feed is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: A group holds 2**16 buckets. With two levels of groups, any 64-bit order leaves few groups at the top.
GROUP_BITS = 16


def _maxima_before(buckets: DataFrame, levels: int = 2) -> DataFrame:
    """(bucket, before): the largest ``top`` of all smaller buckets. ``buckets``: one row (bucket, top) each."""
    rows = (Window.unboundedPreceding, -1)
    if levels == 0:
        return buckets.select("bucket", F.max("top").over(Window.orderBy("bucket").rowsBetween(*rows)).alias("before"))
    grouped = buckets.withColumn("_group", F.shiftright("bucket", GROUP_BITS))
    groups = grouped.groupBy(F.col("_group").alias("bucket")).agg(F.max("top").alias("top"))
    earlier = _maxima_before(groups, levels - 1).select(F.col("bucket").alias("_group"), F.col("before").alias("_earlier"))
    inside = F.max("top").over(Window.partitionBy("_group").orderBy("bucket").rowsBetween(*rows))
    return (grouped.withColumn("_inside", inside).join(earlier, "_group")
                   .select("bucket", F.greatest("_inside", "_earlier").alias("before")))


def running_max(rows: DataFrame, value: Column, order: Column, bucket_width: int, out_col: str,
                inclusive: bool = False) -> DataFrame:
    """Add the largest ``value`` among rows with a smaller ``order`` (or an equal one, with ``inclusive``).

    Null values do not count; the result is null where no row qualifies. ``order`` is a whole number;
    ``bucket_width`` is in its units and sets how many rows one task orders at a time.
    """
    start = F.col("_order") - F.pmod(F.col("_order"), F.lit(bucket_width))
    staged = (rows.withColumns({"_value": value, "_order": order})
                  .withColumn("_bucket", (start / bucket_width).cast("long")))
    tops = staged.groupBy(F.col("_bucket").alias("bucket")).agg(F.max("_value").alias("top"))
    before = _maxima_before(tops).withColumnRenamed("bucket", "_bucket")
    inside = (Window.partitionBy("_bucket").orderBy("_order")
                    .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    return (staged.withColumn("_inside", F.max("_value").over(inside)).join(before, "_bucket")
                  .withColumn(out_col, F.greatest("_inside", "before"))
                  .drop("_value", "_order", "_bucket", "_inside", "before"))


def arrival_watermark(
    events: DataFrame,
    event_time_s: Column,
    arrival_order: Column,
    delay_s: int,
    bucket_width: int,
    out_col: str = "watermark_s",
) -> DataFrame:
    """Add the watermark each row saw on arrival, in epoch seconds.

    ``watermark = max(event time of rows arriving strictly earlier) - delay_s``;
    null when nothing arrived earlier. ``arrival_order`` is numeric (epoch
    micros of an arrival instant, or an offset); ``bucket_width`` is in its
    units and sets the size of the arrival buckets.
    """
    marked = running_max(events, event_time_s, arrival_order, bucket_width, out_col)
    return marked.withColumn(out_col, F.col(out_col) - F.lit(delay_s))


def route_late(
    events: DataFrame,
    event_time_s: Column,
    arrival_col: str,
    window_s: int,
    delay_s: int,
    bucket_s: int = 1,
) -> DataFrame:
    """Mark rows whose tumbling window had closed when they arrived.

    Adds ``window_end`` (timestamp) and ``late`` (boolean): late when the
    window end, in epoch seconds, is at most the arrival watermark.
    """
    end_s = event_time_s - F.pmod(event_time_s, F.lit(window_s)) + F.lit(window_s)
    marked = arrival_watermark(events, event_time_s, F.unix_micros(F.col(arrival_col)), delay_s,
                               bucket_s * 1_000_000)
    return (marked.withColumn("_end", end_s)
                  .withColumn("late", F.coalesce(F.col("_end") <= F.col("watermark_s"), F.lit(False)))
                  .withColumn("window_end", F.timestamp_seconds(F.col("_end")))
                  .drop("_end"))
