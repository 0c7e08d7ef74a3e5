"""Time-bounded joins between event streams.

Every join here has an equality key plus a time condition. The time condition
is turned into an extra equality on a time bucket, so a hot key's rows spread
over many join partitions and only rows close in time meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lower: int,
    upper: int,
    bucket_width: int | None = None,
) -> DataFrame:
    """Inner join on ``keys`` where ``right_ts - left_ts`` lies in ``[lower, upper]`` (inclusive).

    Times are epoch numbers in one unit. Right rows fall in buckets of
    ``bucket_width``; each left row is sent to the buckets its band overlaps
    (two when the width equals the band). Columns of both sides are kept;
    join keys appear once. Columns with equal names other than the keys
    must be renamed by the caller.
    """
    width = bucket_width or max(upper - lower, 1)
    lo = F.col(left_ts) + F.lit(lower)
    hi = F.col(left_ts) + F.lit(upper)
    first_b, last_b = F.floor(lo / width), F.floor(hi / width)
    left_b = left.withColumn("_jb", F.explode(F.sequence(first_b, last_b)))
    right_b = right.withColumn("_jb", F.floor(F.col(right_ts) / width))
    joined = left_b.join(right_b, [*keys, "_jb"])
    diff = F.col(right_ts) - F.col(left_ts)
    return joined.where((diff >= F.lit(lower)) & (diff <= F.lit(upper))).drop("_jb")


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    size: int,
    window_col: str = "window_start",
) -> DataFrame:
    """Inner join on ``keys`` of rows in the same epoch-aligned tumbling window of ``size``.

    Adds ``window_col`` (the window start, in the times' unit).
    """
    lw = left.withColumn(window_col, F.col(left_ts) - F.pmod(F.col(left_ts), F.lit(size)))
    rw = right.withColumn(window_col, F.col(right_ts) - F.pmod(F.col(right_ts), F.lit(size)))
    return lw.join(rw, [*keys, window_col])


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], cols: Sequence[str],
                  out_col: str) -> DataFrame:
    """One row per key: a struct of ``cols`` from its first row in ``order_by`` order.

    A ``min`` over a struct that leads with the order columns, so the
    aggregate is partial and combined map-side (no sort of a hot key).
    """
    payload = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.min(payload).alias("_p"))
    return picked.select(*keys, F.struct(*[F.col("_p")[c].alias(c) for c in cols]).alias(out_col))
