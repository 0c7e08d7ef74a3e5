"""Live per-key caps in event order: pass the first ``cap`` rows, warn once, drop the rest.

``click_caps`` is the streaming form of ``tidemark.plans.clicks.click_blacklist``.
Each (user, ad, local day) keeps its count and the rows that arrived but are
not yet behind the watermark. A row is routed once the watermark passes its
event time: any row that could still precede it in (``ts_s``, ``seq``) order
would be behind the watermark and dropped as late, so numbering in release
order equals numbering in event order. The buffer of a key holds only the
rows within the lateness bound; the state goes when the watermark passes the
end of the key's day.

``click_quota_live`` applies the expiring per-user quota of
``tidemark.plans.clicks.click_quota`` the same way: clicks released in event
order against a count and the time of the last accepted click.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "seq long, user_id long, ad_id long, day date, route string"
STATE_SCHEMA = "n long, seqs array<long>, ts array<long>"


def _route(n: int, cap: int) -> str:
    return "pass" if n <= cap else ("warn" if n == cap + 1 else "drop")


def _step(cap: int, offset_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user_id, ad_id, day = key
        if state.exists:
            n, s_seqs, s_ts = state.get
            seqs, ts = list(s_seqs), list(s_ts)
        else:
            n, seqs, ts = 0, [], []
        for pdf in batches:
            seqs.extend(pdf["seq"].tolist())
            ts.extend(pdf["ts_s"].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        a_seqs, a_ts = np.asarray(seqs, dtype=np.int64), np.asarray(ts, dtype=np.int64)
        order = np.lexsort((a_seqs, a_ts))
        a_seqs, a_ts = a_seqs[order], a_ts[order]
        ready = a_ts < watermark_s
        released = a_seqs[ready]
        routes = [_route(n + i + 1, cap) for i in range(len(released))]
        n += len(released)
        day_end_s = (pd.Timestamp(day).value // 1_000_000_000) + 86400 - offset_s
        if (~ready).any() or watermark_s <= day_end_s:
            state.update((n, a_seqs[~ready].tolist(), a_ts[~ready].tolist()))
            wake = int(a_ts[~ready].min()) + 1 if (~ready).any() else day_end_s + 1
            state.setTimeoutTimestamp(max(wake * 1000, state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        if len(released):
            yield pd.DataFrame({"seq": released, "user_id": user_id, "ad_id": ad_id, "day": day, "route": routes})

    return step


def click_caps(clicks: DataFrame, cap: int = 100, offset_s: int = 8 * 3600, lateness: str = "1 hour") -> DataFrame:
    """Route a click stream (``user_id, ad_id, ts_s, seq``) per (user, ad, local day of ``offset_s``)."""
    day = F.date_from_unix_date(F.floor((F.col("ts_s") + F.lit(offset_s)) / 86400).cast("int"))
    staged = (clicks.select("user_id", "ad_id", "ts_s", "seq", day.alias("day"),
                            F.timestamp_seconds("ts_s").alias("event_time"))
                    .withWatermark("event_time", lateness))
    return staged.groupBy("user_id", "ad_id", "day").applyInPandasWithState(
        _step(cap, offset_s), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


QUOTA_OUTPUT = "seq long, user_id long, route string, prior_count int"
QUOTA_STATE = "n int, accepted_at long, buf_ts array<long>, buf_seq array<long>"


def _quota_step(quota: int, expiry_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            n, accepted_at, b_ts, b_seq = state.get
            ts, seqs = list(b_ts), list(b_seq)
        else:
            n, accepted_at, ts, seqs = 0, None, [], []
        for pdf in batches:
            ts.extend(pdf["ts_s"].tolist())
            seqs.extend(pdf["seq"].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        out_seq, out_route, out_prior, kept = [], [], [], []
        for i in sorted(range(len(ts)), key=lambda i: (ts[i], seqs[i])):
            t = ts[i]
            if t >= watermark_s:
                kept.append(i)
                continue
            if n > 0 and t >= accepted_at + expiry_s:
                n = 0
            out_seq.append(int(seqs[i]))
            out_prior.append(n)
            if n < quota:
                out_route.append("pass")
                n, accepted_at = n + 1, int(t)
            else:
                out_route.append("drop")
        state.update((n, accepted_at, [int(ts[i]) for i in kept], [int(seqs[i]) for i in kept]))
        if kept:
            state.setTimeoutTimestamp(max(int((min(ts[i] for i in kept) + 1) * 1000),
                                          state.getCurrentWatermarkMs() + 1))
        if out_seq:
            yield pd.DataFrame({"seq": out_seq, "user_id": int(key[0]), "route": out_route,
                                "prior_count": np.asarray(out_prior, dtype=np.int32)})

    return step


def click_quota_live(clicks: DataFrame, quota: int = 10, expiry_s: int = 10, lateness: str = "1 hour") -> DataFrame:
    """Live form of the expiring per-user click quota over ``user_id, ts_s, seq``.

    Clicks are applied per user in event order once the watermark passes
    them; the state is the count, the last accepted time and the clicks not
    yet released.
    """
    staged = (clicks.select("user_id", "ts_s", "seq", F.timestamp_seconds("ts_s").alias("event_time"))
                    .withWatermark("event_time", lateness))
    return staged.groupBy("user_id").applyInPandasWithState(
        _quota_step(quota, expiry_s), QUOTA_OUTPUT, QUOTA_STATE, "append", GroupStateTimeout.EventTimeTimeout)
