"""Time windows: tumbling, shifted, sliding, cumulative and session windows.

Event time is always a ``TimestampType`` column. Window arithmetic is done on
``unix_micros`` longs so that bounds are exact and the expressions stay inside
whole-stage code generation.

Sliding windows are the expensive case: a 1 hour window sliding every 5
seconds puts each row into 720 windows, and expanding every row (what
``F.window`` with a slide does) multiplies the data by 720 before the shuffle.
``sliding_window_agg`` instead counts per slide-sized pane (one partial
aggregate, combined map-side), turns each pane into two change events (the
pane entering and leaving the window range), and rebuilds the per-window
totals with a running sum per key. Work is proportional to the number of
panes plus the number of output rows, whatever the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _micros(seconds: float) -> int:
    return int(round(seconds * MICROS_PER_SECOND))


def event_time(col: str | Column, unit: str = "s") -> Column:
    """Epoch number column to a timestamp: unit ``s``, ``ms`` or ``us``."""
    c = F.col(col) if isinstance(col, str) else col
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    if unit == "us":
        return F.timestamp_micros(c)
    raise ValueError(f"unknown time unit {unit!r}")


def window_start_micros(ts: Column, size_s: float, offset_s: float = 0.0) -> Column:
    """Start (epoch micros) of the tumbling window of ``size_s`` seconds holding ``ts``."""
    t = F.unix_micros(ts)
    size = F.lit(_micros(size_s))
    off = _micros(offset_s)
    if off:
        return t - F.pmod(t - F.lit(off), size)
    return t - F.pmod(t, size)


def tumbling_window(
    df: DataFrame,
    time_col: str,
    size_s: float,
    offset_s: float = 0.0,
    start_col: str = "window_start",
    end_col: str = "window_end",
) -> DataFrame:
    """Add the bounds of the epoch-aligned half-open tumbling window of each row.

    ``offset_s`` shifts the grid, e.g. 600 gives hourly windows ``[hh:10, hh+1:10)``.
    """
    start = window_start_micros(F.col(time_col), size_s, offset_s)
    return (df.withColumn(start_col, F.timestamp_micros(start))
              .withColumn(end_col, F.timestamp_micros(start + F.lit(_micros(size_s)))))


def tumbling_window_agg(
    df: DataFrame,
    time_col: str,
    size_s: float,
    keys: Sequence[str],
    aggs: Sequence[Column],
    offset_s: float = 0.0,
) -> DataFrame:
    """Aggregate per key and tumbling window; empty windows emit nothing."""
    return (tumbling_window(df, time_col, size_s, offset_s)
            .groupBy("window_start", "window_end", *keys)
            .agg(*aggs))


def sliding_window_agg(
    df: DataFrame,
    time_col: str,
    size_s: float,
    slide_s: float,
    keys: Sequence[str],
    sums: dict[str, Column] | None = None,
    count_col: str = "cnt",
    min_start: Column | None = None,
) -> DataFrame:
    """Row count (and sums of additive measures) per key in sliding windows.

    Windows are ``size_s`` long, start every ``slide_s`` seconds aligned to the
    epoch and are half-open. One row per (window, key) holding at least one
    row: ``window_start``, ``window_end``, the keys, ``count_col`` and one
    column per entry of ``sums``. Null keys form their own group.

    ``min_start`` (epoch micros, optional) is the earliest window start a row
    may still count in; a row counts only in its windows starting at or after
    it (allowed lateness), and in none when all its windows start earlier.

    Plan: one partial+final aggregate to panes, a small exchange of pane change
    events clustered by key, a running sum, and an explode of each constant
    stretch into the window starts it covers. Per key the work is bounded by
    the number of panes in the time range, so a hot key costs no more than a
    cold one after the map-side combine.
    """
    size, slide = _micros(size_s), _micros(slide_s)
    sums = dict(sums or {})
    if size % slide != 0 or size < slide:
        if min_start is not None:
            raise ValueError("min_start needs a size that is a multiple of the slide")
        return _sliding_window_agg_expand(df, time_col, size_s, slide_s, keys, sums, count_col)

    t = F.unix_micros(F.col(time_col))
    pane = t - F.pmod(t, F.lit(slide))
    # Pane p is inside windows starting in [p - size + slide, p]: it enters at
    # start p - size + slide (or later, with min_start) and leaves at p + slide.
    first = pane - F.lit(size - slide)
    if min_start is not None:
        aligned = min_start + F.pmod(F.lit(slide) - F.pmod(min_start, F.lit(slide)), F.lit(slide))
        first = F.greatest(first, aligned)
    staged = df.select(*keys, pane.alias("_pane"), first.alias("_first"),
                       *[c.alias(f"_v_{name}") for name, c in sums.items()])
    if min_start is not None:
        staged = staged.where(F.col("_first") <= F.col("_pane"))
    panes = (staged.groupBy(*keys, "_pane", "_first")
                   .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{n}").alias(f"_v_{n}") for n in sums]))

    enter = F.struct(
        F.col("_first").alias("s"),
        F.col("_n").alias("dn"),
        *[F.col(f"_v_{n}").alias(f"d_{n}") for n in sums],
    )
    leave = F.struct(
        (F.col("_pane") + F.lit(slide)).alias("s"),
        (-F.col("_n")).alias("dn"),
        *[(-F.col(f"_v_{n}")).alias(f"d_{n}") for n in sums],
    )
    deltas = panes.select(*keys, F.explode(F.array(enter, leave)).alias("_e")).select(*keys, "_e.*")

    w = Window.partitionBy(*keys).orderBy("s")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = deltas.select(
        *keys,
        "s",
        F.lead("s").over(w).alias("next_s"),
        F.sum("dn").over(running).alias("run_n"),
        *[F.sum(f"d_{n}").over(running).alias(f"run_{n}") for n in sums],
    )
    starts = F.explode(F.sequence(F.col("s"), F.col("next_s") - F.lit(slide), F.lit(slide)))
    # Of changes at the same start, the last one holds the sum of them all.
    out = (events.where((F.col("next_s") > F.col("s")) & (F.col("run_n") > 0))
                 .select(*keys, starts.alias("_ws"), "run_n", *[f"run_{n}" for n in sums]))
    return out.select(
        F.timestamp_micros(F.col("_ws")).alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size)).alias("window_end"),
        *keys,
        F.col("run_n").alias(count_col),
        *[F.col(f"run_{n}").alias(n) for n in sums],
    )


def _sliding_window_agg_expand(df, time_col, size_s, slide_s, keys, sums, count_col):
    """Fallback when the size is not a multiple of the slide: Spark's own window()."""
    win = F.window(F.col(time_col), f"{_micros(size_s)} microseconds", f"{_micros(slide_s)} microseconds")
    return (df.groupBy(win.alias("w"), *keys)
              .agg(F.count(F.lit(1)).alias(count_col), *[F.sum(c).alias(n) for n, c in sums.items()])
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, count_col, *sums.keys()))


def cumulative_window_agg(
    df: DataFrame,
    time_col: str,
    step_s: float,
    size_s: float,
    keys: Sequence[str],
    count_col: str = "cnt",
) -> DataFrame:
    """Counts in windows that grow by ``step_s`` up to ``size_s``.

    Each period ``[h, h + size)`` has windows ``[h, h + step)``, ``[h, h + 2 step)``
    ... ``[h, h + size)``. A row at time t belongs to those whose end is after t.
    Each (key, period) is one row with a counter per window, so the rows are
    grouped and shuffled once.
    """
    size, step = _micros(size_s), _micros(step_s)
    t = F.unix_micros(F.col(time_col))
    into = F.pmod(t, F.lit(size))
    ends = range(step, size + 1, step)
    periods = (df.select(*keys, (t - into).alias("_h"), into.alias("_t"))
                 .groupBy(*keys, "_h").agg(*[F.count_if(F.col("_t") < end).alias(f"_n{end}") for end in ends]))
    windows = F.array(*[F.struct((F.col("_h") + end).alias("e"), F.col(f"_n{end}").alias("n")) for end in ends])
    return (periods.select(*keys, "_h", F.explode(windows).alias("_w")).where(F.col("_w.n") > 0)
                   .select(*keys,
                           F.timestamp_micros(F.col("_h")).alias("window_start"),
                           F.timestamp_micros(F.col("_w.e")).alias("window_end"),
                           F.col("_w.n").alias(count_col)))


def session_window_agg(
    df: DataFrame,
    time_col: str,
    gap_s: float,
    keys: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Group each key's rows into sessions closed by a gap longer than ``gap_s``.

    A row exactly ``gap_s`` after the previous one stays in the session. The
    session end is the last row's time plus the gap. Spark merges sessions
    inside each map partition before the shuffle, so a hot key ships one row
    per local session rather than its raw rows.
    """
    sw = F.session_window(F.col(time_col), f"{_micros(gap_s)} microseconds")
    return (df.groupBy(*keys, sw.alias("session"))
              .agg(*aggs)
              .withColumn("session_start", F.col("session.start"))
              .withColumn("session_end", F.col("session.end"))
              .drop("session"))
