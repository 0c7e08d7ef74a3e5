"""Traffic analytics over behaviour events: trending items, page views, visitors.

All operators take a DataFrame with an event-time ``TimestampType`` column and
return a DataFrame; they never collect data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import polynomial_offset
from tidemark.operators.ranking import ranking_report, top_counts, top_n
from tidemark.operators.windows import sliding_window_agg, tumbling_window, tumbling_window_agg


def hot_items(
    views: DataFrame,
    time_col: str = "event_time",
    item_col: str = "item_id",
    size_s: float = 3600,
    slide_s: float = 300,
    n: int = 5,
) -> DataFrame:
    """Top ``n`` items by view count per sliding window.

    Output: ``window_end, item_id, cnt, rank``; ties go to the smaller item.
    Counting runs through ``sliding_window_agg`` (pane counts, no per-row
    fan-out); ranking sorts only rows that can be among a window's first n.
    """
    counts = sliding_window_agg(views, time_col, size_s, slide_s, [item_col])
    return top_counts(counts, "window_end", item_col, n).select("window_end", item_col, "cnt", "rank")


def hot_items_report(ranked: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Render each window's ranking as one text block.

    First line ``window_end=yyyy-MM-dd HH:mm:ss`` (UTC), then ``No.R item=I count=C``
    per rank, joined by newlines.
    """
    header = F.concat(F.lit("window_end="), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    line = F.format_string("No.%d item=%d count=%d", F.col("rank"), F.col(item_col), F.col("cnt"))
    return ranking_report(ranked, "window_end", header, line)


def page_views(views: DataFrame, time_col: str = "event_time", size_s: float = 3600) -> DataFrame:
    """Rows per tumbling window: ``window_start, window_end, pv``.

    A skewed feed needs no salting: the partial aggregate combines each map
    partition's rows per window before the exchange.
    """
    return tumbling_window_agg(views, time_col, size_s, [], [F.count(F.lit(1)).alias("pv")])


def unique_visitors(views: DataFrame, time_col: str = "event_time", user_col: str = "user_id",
                    size_s: float = 3600) -> DataFrame:
    """Exact distinct users per tumbling window: ``window_start, window_end, uv``.

    Deduplicating (window, user) first is an aggregate combined map-side, and
    the distinct count then runs on the deduplicated pairs.
    """
    pairs = tumbling_window(views, time_col, size_s).select("window_start", "window_end", user_col).distinct()
    return pairs.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))


def unique_visitors_bitmap(views: DataFrame, time_col: str = "event_time", user_col: str = "user_id",
                           size_s: float = 3600, bits: int = 29, base: int = 61) -> DataFrame:
    """Visitors per window counted as set bits of a ``2^bits``-bit map.

    Each user sets the bit at ``polynomial_offset(decimal text of id)``; users
    whose offsets collide count once. Counting distinct offsets gives exactly
    the number of set bits without materialising a bitmap per window.
    """
    visitors = tumbling_window(views, time_col, size_s)
    offsets = visitors.select("window_end", polynomial_offset(F.col(user_col).cast("string"), base, bits).alias("offset"))
    return offsets.distinct().groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))


def unique_visitors_estimate(views: DataFrame, time_col: str = "event_time", user_col: str = "user_id",
                             size_s: float = 3600, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per window with HyperLogLog++ (fixed memory per window).

    ``rsd`` 0.01 keeps the relative error well under 5%; small windows are
    counted exactly by the sparse representation.
    """
    return tumbling_window_agg(
        views, time_col, size_s, [],
        [F.approx_count_distinct(user_col, rsd).cast("double").alias("uv_estimate")],
    ).select("window_start", "uv_estimate")


def running_unique_visitors(views: DataFrame, ts_col: str = "ts_s", user_col: str = "user_id",
                            size_s: int = 3600) -> DataFrame:
    """Per window and user: the user's first time and the visitor count when they appeared.

    ``uv_so_far`` numbers users by (first time, user id). Numbering a whole
    window in one sort would put every visitor of an hour into one task, so
    the number is built in two levels: how many users first appeared in each
    earlier second (a table of at most ``size_s`` rows per window), plus the
    user's position among users first seen in the same second.
    """
    ts = F.col(ts_col)
    start = ts - F.pmod(ts, F.lit(size_s))
    firsts = (views.select(user_col, ts_col, start.alias("_ws"))
                   .groupBy("_ws", user_col).agg(F.min(ts_col).alias("first_ts")))
    per_second = firsts.groupBy("_ws", "first_ts").agg(F.count(F.lit(1)).alias("_k"))
    before = per_second.select(
        "_ws", "first_ts",
        F.coalesce(F.sum("_k").over(Window.partitionBy("_ws").orderBy("first_ts")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = firsts.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_ws", "first_ts").orderBy(user_col)))
    return (within.join(before, ["_ws", "first_ts"])
                  .select(F.timestamp_seconds(F.col("_ws") + F.lit(size_s)).alias("window_end"),
                          user_col, "first_ts",
                          (F.col("_before") + F.col("_pos")).cast("long").alias("uv_so_far")))


def most_active(events: DataFrame, key_col: str, n: int, window_keys: Sequence[str] = ()) -> DataFrame:
    """The ``n`` keys with the most rows (per window when ``window_keys`` is given)."""
    counts = events.groupBy(*window_keys, key_col).agg(F.count(F.lit(1)).alias("cnt"))
    order = [F.col("cnt").desc(), F.col(key_col).asc()]
    if window_keys:
        return top_n(counts, list(window_keys), order, n)
    from tidemark.operators.ranking import global_top_n
    return global_top_n(counts, order, n)


def cap_per_group(events: DataFrame, id_col: str, group_cols: Sequence[str], order_cols: Sequence[Column],
                  cap: int, route_col: str = "route") -> DataFrame:
    """Route rows per group in order: ``pass`` up to ``cap``, ``warn`` at cap+1, ``drop`` after.

    A hot group (one bot clicking one ad all day) must not be sorted in one
    task, so only the first ``cap + 1`` rows per group are ranked: the
    partial group limit keeps at most that many per map partition before
    the exchange. Their ranks join back to all rows on the unique ``id_col``,
    a key with no skew; every row not ranked is beyond the cap.
    """
    firsts = top_n(events, list(group_cols), list(order_cols), cap + 1, rank_col="_n").select(id_col, "_n")
    n = F.col("_n")
    return (events.join(firsts, id_col, "left")
                  .withColumn(route_col, F.when(n.isNull(), "drop").when(n <= cap, "pass")
                                          .when(n == cap + 1, "warn").otherwise("drop"))
                  .drop("_n"))
