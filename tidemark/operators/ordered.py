"""Per-key ordered computations that stay parallel when one key is hot.

Running totals and "previous row" values are window functions over a key in
order. ``Window.partitionBy(key)`` puts every row of a key into one task, so
a key holding a third of the data would run in one task. Both operators here
split each key's order into buckets: a bucket column that never decreases
along the order (an hour of event time, a range of arrival offsets). Rows are
windowed per (key, bucket), which spreads a hot key over many tasks, and what
a bucket needs from earlier buckets comes from a small table with one row per
(key, bucket), ordered per key.

Keys are packed into one struct column: structs compare equal when their
null fields match, so null keys still form their own group, and the windows
and the join of the small carry table all cluster on the same
``(key struct, bucket)`` partitioning. Every window runs before that join,
so the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _clustered(df: DataFrame, keys: Sequence[str], bucket: Column | None) -> DataFrame:
    """Add the ``_k`` key struct and ``_bkt`` bucket; with ``bucket`` None, reuse the ones an
    earlier step kept (``keep_cluster``), so the rows stay clustered as they are."""
    if bucket is None:
        return df
    return df.withColumn("_bkt", bucket).withColumn("_k", F.struct(*[F.col(k) for k in keys]))


def _dealt(df: DataFrame, keys: Sequence[str], bucket: Column | None) -> DataFrame:
    """Deal the rows out by key and bucket as they are, so that helper columns aren't shuffled and
    steps that need the same columns of the same rows share one shuffle."""
    return df if bucket is None else df.repartition(F.struct(*[F.col(k) for k in keys]), bucket)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column | None,
    sums: dict[str, Column] | None = None,
    count_col: str = "running_count",
    include_current: bool = True,
    keep_cluster: bool = False,
) -> DataFrame:
    """Add running count and sums per key in ``order_by`` order.

    ``sums`` maps output names to value columns. With ``include_current``
    false the totals cover only rows strictly before the current one (null
    sums become 0 counts / null sums at the start).
    """
    sums = dict(sums or {})
    per_bucket = _clustered(df, keys, bucket).groupBy("_k", "_bkt").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(c).alias(f"_bs_{n}") for n, c in sums.items()])
    before = Window.partitionBy("_k").orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "_k", "_bkt",
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_cn"),
        *[F.sum(f"_bs_{n}").over(before).alias(f"_cs_{n}") for n in sums])

    upper = Window.currentRow if include_current else -1
    inside = Window.partitionBy("_k", "_bkt").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, upper)
    counted = _clustered(_dealt(df, keys, bucket), keys, bucket).withColumns(
        {"_in": F.count(F.lit(1)).over(inside), **{f"_is_{n}": F.sum(c).over(inside) for n, c in sums.items()}})
    out = counted.join(carry, ["_k", "_bkt"], "left")
    out = out.withColumn(count_col, (F.col("_in") + F.coalesce(F.col("_cn"), F.lit(0))).cast("long"))
    for n in sums:
        inside_sum, carried = F.col(f"_is_{n}"), F.col(f"_cs_{n}")
        total = F.when(inside_sum.isNull(), carried).when(carried.isNull(), inside_sum) \
                 .otherwise(inside_sum + carried)
        out = out.withColumn(n, total)
    out = out.drop("_in", "_cn", *[f"_{p}_{n}" for n in sums for p in ("is", "cs")])
    return out if keep_cluster else out.drop("_k", "_bkt")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column | None,
    cols: Sequence[str],
    k: int = 1,
    prefix: str = "prev",
    keep_cluster: bool = False,
) -> DataFrame:
    """Add the values of the ``k`` previous rows of the same key, in ``order_by`` order.

    For each ``c`` in ``cols`` and ``j`` in 1..k adds ``{prefix}{j}_{c}``: the
    value ``j`` rows back, null when the key has fewer earlier rows. Rows
    inside a bucket use ``lag``; the first rows of a bucket take the last
    ``k`` rows of the key's earlier buckets, gathered from the last ``k`` rows
    of each bucket (at most k non-empty buckets back suffice).
    """
    inside = Window.partitionBy("_k", "_bkt").orderBy(*order_by)
    staged = _clustered(_dealt(df, keys, bucket), keys, bucket).withColumns(
        {"_rn": F.row_number().over(inside), **{f"_lag{j}_{c}": F.lag(c, j).over(inside) for j in range(1, k + 1) for c in cols}})

    order_names = [f"_o{i}" for i in range(len(order_by))]
    tail_struct = F.struct(*[F.col(n) for n in order_names], *[F.col(c).alias(c) for c in cols])
    last_k = Window.partitionBy("_k", "_bkt").orderBy(*[F.col(n).desc() for n in order_names])
    # The last k rows of each bucket, oldest first; once in order, they go on without the order's columns.
    tails = (_clustered(df, keys, bucket).withColumns(dict(zip(order_names, order_by)))
                   .select("_k", "_bkt", tail_struct.alias("_t"), F.row_number().over(last_k).alias("_rk"))
                   .where(F.col("_rk") <= k)
                   .groupBy("_k", "_bkt")
                   .agg(F.transform(F.array_sort(F.collect_list("_t")), lambda t: F.struct(*[t[c].alias(c) for c in cols])).alias("_tail")))
    earlier = Window.partitionBy("_k").orderBy("_bkt").rowsBetween(-k, -1)
    gathered = F.flatten(F.collect_list("_tail").over(earlier))
    start = F.greatest(F.size(gathered) - F.lit(k) + F.lit(1), F.lit(1))
    carry = tails.select("_k", "_bkt", F.slice(gathered, start, F.lit(k)).alias("_carry"))
    out = staged.join(carry, ["_k", "_bkt"], "left")
    out = out.withColumn("_carry", F.coalesce(F.col("_carry"), F.array().cast(carry.schema["_carry"].dataType)))
    csize = F.size("_carry")
    for j in range(1, k + 1):
        idx = csize - F.lit(j) + F.col("_rn")  # 1-based position in the carried rows
        for c in cols:
            from_carry = F.when(idx >= 1, F.get(F.col("_carry"), idx - 1)[c])
            out = out.withColumn(f"{prefix}{j}_{c}",
                                 F.when(F.col("_rn") > j, F.col(f"_lag{j}_{c}")).otherwise(from_carry))
    out = out.drop("_rn", "_carry", *[f"_lag{j}_{c}" for j in range(1, k + 1) for c in cols])
    return out if keep_cluster else out.drop("_k", "_bkt")


def with_next_match(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column | None,
    match: Column,
    cols: Sequence[str],
    out_col: str = "next_match",
    keep_cluster: bool = False,
) -> DataFrame:
    """Add ``out_col``: a struct of ``cols`` from the first later row of the key where
    ``match`` holds (strictly after the current row in ``order_by`` order), or null.

    Inside a bucket the first later match is the last match seen walking the
    bucket backwards (a running frame, linear in the bucket's rows); otherwise
    it is the first match of the key's later buckets, found the same way on a
    table with one row per (key, bucket). ``order_by`` must be a total order.
    """
    order_names = [f"_o{i}" for i in range(len(order_by))]
    helpers = {"_m": F.coalesce(match, F.lit(False)), **dict(zip(order_names, order_by))}
    found = F.struct(*[F.col(c).alias(c) for c in cols])
    later_inside = (Window.partitionBy("_k", "_bkt").orderBy(*[F.col(n).desc() for n in order_names])
                          .rowsBetween(Window.unboundedPreceding, -1))
    staged = _clustered(_dealt(df, keys, bucket), keys, bucket).withColumns(helpers).withColumn(
        "_nx", F.last(F.when(F.col("_m"), found), ignorenulls=True).over(later_inside))
    first = F.min(F.when(F.col("_m"), F.struct(*order_names, found.alias("found"))))
    per_bucket = _clustered(df, keys, bucket).withColumns(helpers).groupBy("_k", "_bkt").agg(first["found"].alias("_bf"))
    later_buckets = (Window.partitionBy("_k").orderBy(F.col("_bkt").desc())
                           .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select("_k", "_bkt", F.last("_bf", ignorenulls=True).over(later_buckets).alias("_carry"))
    out = staged.join(carry, ["_k", "_bkt"], "left")
    out = out.withColumn(out_col, F.coalesce("_nx", "_carry")).drop("_m", "_nx", "_carry", *order_names)
    return out if keep_cluster else out.drop("_k", "_bkt")
