"""Live event-sequence detection with per-key state and event-time timeouts.

``order_timeouts`` is the streaming form of ``tidemark.plans.orders.order_timeout``:
each ``create`` is matched with the first later ``pay`` of its order (event
order ``ts_s`` then ``seq``) when that pay comes less than ``limit_s`` after
it, else it times out at ``create + limit_s``. The state of an order holds
only its undecided creates and the pays they may still need. A create is
decided once the watermark passes its deadline: every pay that could match
it has arrived by then, or is behind the watermark and dropped as late, so
the decision is final and each create is emitted exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = ("create_seq long, order_id long, create_ts long, status string, pay_ts long, timeout_ts long")
STATE_SCHEMA = "seqs array<long>, kinds array<string>, ts array<long>"


def _decide(seqs: np.ndarray, kinds: np.ndarray, ts: np.ndarray, watermark_s: float, limit_s: int):
    """Split an order's buffered events into decided creates and what stays in state.

    Returns the decided rows, the events sorted in event order with a mask of
    those to keep, and the next deadline among undecided creates (or None).
    """
    order = np.lexsort((seqs, ts))
    seqs, kinds, ts = seqs[order], kinds[order], ts[order]
    is_pay = kinds == "pay"
    decided, keep = [], np.zeros(len(ts), dtype=bool)
    pending_deadlines = []
    for i in np.flatnonzero(kinds == "create"):
        deadline = ts[i] + limit_s
        if deadline > watermark_s:
            keep[i] = True
            pending_deadlines.append(deadline)
            continue
        later = np.flatnonzero(is_pay[i + 1:])
        pay_ts = None
        if len(later):
            first = ts[i + 1 + later[0]]
            if first - ts[i] < limit_s:
                pay_ts = int(first)
        if pay_ts is not None:
            decided.append((int(seqs[i]), int(ts[i]), "paid", pay_ts, None))
        else:
            decided.append((int(seqs[i]), int(ts[i]), "timeout", None, int(deadline)))
    # Pays stay while an undecided create before them may need them, or a create still
    # to arrive: such a create is not behind the watermark, so it needs pays from there on.
    floor = min(float(ts[keep].min()), watermark_s) if keep.any() else watermark_s
    keep |= is_pay & (ts >= floor)
    nxt = min(pending_deadlines) if pending_deadlines else None
    return decided, (seqs, kinds, ts, keep), nxt


def _step(limit_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order_id = int(key[0])
        if state.exists:
            s_seqs, s_kinds, s_ts = state.get
            seqs, kinds, ts = list(s_seqs), list(s_kinds), list(s_ts)
        else:
            seqs, kinds, ts = [], [], []
        for pdf in batches:
            seqs.extend(pdf["seq"].tolist())
            kinds.extend(pdf["event_type"].tolist())
            ts.extend(pdf["ts_s"].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        decided, (a_seqs, a_kinds, a_ts, keep), nxt = _decide(
            np.asarray(seqs, dtype=np.int64), np.asarray(kinds, dtype=object), np.asarray(ts, dtype=np.int64),
            watermark_s, limit_s)
        if keep.any():
            state.update((a_seqs[keep].tolist(), a_kinds[keep].tolist(), a_ts[keep].tolist()))
            # Wake up when the next create is due, or when the kept pays can go.
            wake = nxt if nxt is not None else int(a_ts[keep].max()) + limit_s
            state.setTimeoutTimestamp(max(int(wake * 1000), state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if decided:
            out = pd.DataFrame(decided, columns=["create_seq", "create_ts", "status", "pay_ts", "timeout_ts"])
            out.insert(1, "order_id", order_id)
            yield out.astype({"pay_ts": "Int64", "timeout_ts": "Int64"})

    return step


def order_timeouts(events: DataFrame, limit_s: int = 900, lateness: str = "30 minutes") -> DataFrame:
    """Streaming create/pay matching over an order-event stream (``order_id, event_type, ts_s, seq``).

    The watermark trails the largest event time by ``lateness``; events
    behind it are dropped, so ``lateness`` must cover the feed's disorder.
    """
    staged = (events.where(F.col("event_type").isin("create", "pay"))
                    .select("order_id", "event_type", "ts_s", "seq", F.timestamp_seconds("ts_s").alias("event_time"))
                    .withWatermark("event_time", lateness))
    return staged.groupBy("order_id").applyInPandasWithState(
        _step(limit_s), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


BURST_OUTPUT = "user_id long, period_start long, failures int"
BURST_STATE = "open boolean, start long, n int, buf_ts array<long>, buf_seq array<long>, buf_type array<string>"


def _burst_step(period_s: int, min_failures: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            is_open, start, n, b_ts, b_seq, b_type = state.get
            ts, seq, kind = list(b_ts), list(b_seq), list(b_type)
        else:
            is_open, start, n, ts, seq, kind = False, None, 0, [], [], []
        for pdf in batches:
            ts.extend(pdf["ts_s"].tolist())
            seq.extend(pdf["seq"].tolist())
            kind.extend(pdf["event_type"].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        periods, kept = [], []
        for i in sorted(range(len(ts)), key=lambda i: (ts[i], seq[i])):
            t = ts[i]
            if t >= watermark_s:
                kept.append(i)
                continue
            if is_open and t >= start + period_s:
                if n >= min_failures:
                    periods.append((start, n))
                is_open = False
            if not is_open:
                if kind[i] == "fail":
                    is_open, start, n = True, int(t), 1
            elif kind[i] == "fail":
                n += 1
            else:
                is_open = False
        # Every event still to come is at or after the watermark: one past the period end closes it first.
        if is_open and start + period_s <= watermark_s:
            if n >= min_failures:
                periods.append((start, n))
            is_open = False
        state.update((is_open, start, n, [int(ts[i]) for i in kept], [int(seq[i]) for i in kept],
                      [kind[i] for i in kept]))
        wakes = ([min(ts[i] for i in kept) + 1] if kept else []) + ([start + period_s] if is_open else [])
        if wakes:
            state.setTimeoutTimestamp(max(int(min(wakes) * 1000), state.getCurrentWatermarkMs() + 1))
        if periods:
            yield pd.DataFrame({"user_id": int(key[0]), "period_start": [p for p, _ in periods],
                                "failures": np.asarray([c for _, c in periods], dtype=np.int32)})

    return step


def failure_bursts_live(events: DataFrame, period_s: int = 5, min_failures: int = 3,
                        lateness: str = "1 minute") -> DataFrame:
    """Live form of ``tidemark.plans.logins.login_fail_burst`` over ``user_id, event_type, ts_s, seq``.

    Events are applied per user in event order once the watermark passes
    them; an open period closes at the first later event past its end or when
    the watermark passes its end, and a success inside it cancels it.
    """
    staged = (events.select("user_id", "event_type", "ts_s", "seq", F.timestamp_seconds("ts_s").alias("event_time"))
                    .withWatermark("event_time", lateness))
    return staged.groupBy("user_id").applyInPandasWithState(
        _burst_step(period_s, min_failures), BURST_OUTPUT, BURST_STATE, "append", GroupStateTimeout.EventTimeTimeout)
