"""Top-n rankings and their text rendering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per partition in ``order_by`` order, numbered from 1.

    ``order_by`` must be a total order (end with a unique column) so that ties
    resolve the same way on every run. Spark plans ``row_number() <= n`` with a
    partial ``WindowGroupLimit`` before the exchange, so only n rows per group
    and map partition cross the network.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_counts(df: DataFrame, window_col: str, item_col: str, n: int, count_col: str = "cnt") -> DataFrame:
    """The rows of ``top_n`` per window by highest count, then smallest item, without sorting all of ``df``.

    The smallest items of each count, one for each of some groups of items, are
    real rows: no row behind the n-th best of them can be among the first n of
    its window. Finding that limit takes one small aggregate, and hardly more
    than n rows per window pass it. The limits, one row per window, are broadcast.
    """
    group = F.pmod(F.xxhash64(item_col), F.lit(4 * n)).alias("_group")
    some = df.groupBy(window_col, F.col(count_col).alias("_least"), group).agg(F.min(item_col).alias("_last"))
    limits = (top_n(some, [window_col], [F.col("_least").desc(), F.col("_last").asc()], n, "_rank")
              .where(F.col("_rank") == n).select(window_col, "_least", "_last"))
    count, item = F.col(count_col), F.col(item_col)
    within = (count > F.col("_least")) | (count == F.col("_least")) & (item.isNull() | (item <= F.col("_last")))
    kept = df.join(F.broadcast(limits), window_col, "left").where(F.col("_least").isNull() | within).drop("_least", "_last")
    return top_n(kept, [window_col], [count.desc(), item.asc()], n)


def global_top_n(df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered from 1.

    ``orderBy().limit(n)`` plans a ``TakeOrderedAndProject``: each partition
    keeps its own n best rows and only those reach the final merge, so the
    whole input is never sorted in one place.
    """
    best = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return best.withColumn(rank_col, F.row_number().over(w))


def ranking_report(
    ranked: DataFrame,
    group_col: str,
    header: Column,
    line: Column,
    rank_col: str = "rank",
    report_col: str = "report",
) -> DataFrame:
    """One text block per group: a header line, then one line per rank in rank order.

    ``ranked`` holds at most n rows per group (a top-n result), so collecting
    a group's lines into one array is bounded by n.
    """
    lines = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("text"))))
    return (ranked.groupBy(group_col)
                  .agg(F.first(header).alias("_header"), lines.alias("_lines"))
                  .select(group_col,
                          F.concat_ws("\n", F.col("_header"),
                                      F.array_join(F.transform("_lines", lambda x: x["text"]), "\n"))
                          .alias(report_col)))
