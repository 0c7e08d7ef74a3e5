"""Live "previous row of the same key" in event order, for alerting on consecutive events.

``with_previous_live`` keeps, per key, the last ``k`` released rows and the rows
that arrived but are not yet behind the watermark. Rows are released in
(time, tie) order once the watermark passes their time, each carrying the
values of the key's previous ``k`` released rows; rows that could still precede a
released row are behind the watermark and dropped as late, so the previous
row is the same as in the table form (``tidemark.operators.ordered.with_previous``).
Alerts on consecutive events are then plain filters on the released rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _carried(ts: str, tie: str, cols: Sequence[str]) -> list[str]:
    return [ts, tie, *[c for c in cols if c not in (ts, tie)]]


def _plain(v):
    """A state value as a plain Python object (numpy scalars unwrapped, missing as None)."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def _step(key: str, ts: str, tie: str, cols: Sequence[str], k: int):
    carried = _carried(ts, tie, cols)

    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            saved = state.get
            last = {c: list(v) for c, v in zip(carried, saved[:len(carried)])}
            buf = {c: list(v) for c, v in zip(carried, saved[len(carried):])}
        else:
            last, buf = {c: [] for c in carried}, {c: [] for c in carried}
        for pdf in batches:
            for c in carried:
                buf[c].extend(pdf[c].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        frame = pd.DataFrame(buf, columns=carried)
        frame = frame.sort_values([ts, tie], kind="mergesort", ignore_index=True)
        ready = frame[ts].to_numpy(dtype=np.float64) < watermark_s
        released, kept = frame[ready].reset_index(drop=True), frame[~ready].reset_index(drop=True)
        if len(released):
            out = released.copy()
            out.insert(0, key, key_value[0])
            h = len(last[ts])
            for c in cols:
                history = last[c] + released[c].tolist()  # oldest first
                for j in range(1, k + 1):
                    out[f"prev{j}_{c}"] = pd.Series(
                        [history[h + r - j] if h + r - j >= 0 else None for r in range(len(released))], dtype=object)
            out["n_prev"] = [min(k, h + r) for r in range(len(released))]
            for c in carried:
                last[c] = [_plain(v) for v in (last[c] + released[c].tolist())[-k:]]
        if last[ts] or len(kept):
            state.update((*[last[c] for c in carried], *[kept[c].tolist() for c in carried]))
            if len(kept):
                wake = float(kept[ts].min()) + 1
                state.setTimeoutTimestamp(max(int(wake * 1000), state.getCurrentWatermarkMs() + 1))
        if len(released):
            yield out

    return step


def with_previous_live(stream: DataFrame, key: str, ts: str, tie: str, cols: Sequence[str],
                       lateness: str, k: int = 1) -> DataFrame:
    """Release ``key, ts, tie, cols`` rows in event order with ``prev{j}_<c>`` (j = 1..k) and ``n_prev``.

    ``ts`` is epoch seconds; the watermark trails the largest ``ts`` by
    ``lateness``. The last ``k`` rows of every key stay in state (they are
    the previous rows of the key's next ones).
    """
    fields = {f.name: f.dataType for f in stream.schema.fields}
    carried = _carried(ts, tie, cols)
    out_fields = [T.StructField(key, fields[key]), *[T.StructField(c, fields[c]) for c in carried],
                  *[T.StructField(f"prev{j}_{c}", fields[c]) for c in cols for j in range(1, k + 1)],
                  T.StructField("n_prev", T.IntegerType())]
    state_fields = [*[T.StructField(f"last_{c}", T.ArrayType(fields[c])) for c in carried],
                    *[T.StructField(f"buf_{c}", T.ArrayType(fields[c])) for c in carried]]
    staged = (stream.select(key, *carried, F.timestamp_seconds(F.col(ts)).alias("_event_time"))
                    .withWatermark("_event_time", lateness))
    return staged.groupBy(key).applyInPandasWithState(
        _step(key, ts, tie, cols, k), T.StructType(out_fields), T.StructType(state_fields), "append",
        GroupStateTimeout.EventTimeTimeout)


def jump_alerts_live(readings: DataFrame, threshold: float = 10.0, lateness: str = "20 minutes") -> DataFrame:
    """Live form of the temperature jump alert over a stream of parsed readings
    (``sensor_id, ts_s, line_no, temperature``)."""
    rows = with_previous_live(readings, "sensor_id", "ts_s", "line_no", ["temperature"], lateness)
    jump = F.abs(F.col("temperature") - F.col("prev1_temperature")) > threshold
    return (rows.where((F.col("n_prev") >= 1) & jump)
                .select("line_no", "sensor_id", "ts_s", F.col("prev1_temperature").alias("prev_temp"),
                        F.col("temperature").alias("temp")))


def failure_pairs_live(events: DataFrame, within_s: int = 2, lateness: str = "1 minute") -> DataFrame:
    """Live form of the login failure pairs over a stream of ``user_id, event_type, ts_s, seq``."""
    rows = with_previous_live(events, "user_id", "ts_s", "seq", ["event_type", "seq", "ts_s"], lateness)
    both = (F.col("event_type") == "fail") & (F.col("prev1_event_type") == "fail")
    return (rows.where((F.col("n_prev") >= 1) & both & (F.col("ts_s") - F.col("prev1_ts_s") <= within_s))
                .select("user_id", F.col("prev1_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
                        F.col("prev1_ts_s").alias("first_ts"), F.col("ts_s").alias("second_ts")))


def consecutive_failures_live(events: DataFrame, within_s: int = 5, lateness: str = "1 minute") -> DataFrame:
    """Live form of three adjacent login failures spanning less than ``within_s`` seconds."""
    rows = with_previous_live(events, "user_id", "ts_s", "seq", ["event_type", "seq", "ts_s"], lateness, k=2)
    fails = ((F.col("event_type") == "fail") & (F.col("prev1_event_type") == "fail")
             & (F.col("prev2_event_type") == "fail"))
    return (rows.where((F.col("n_prev") >= 2) & fails & (F.col("ts_s") - F.col("prev2_ts_s") < within_s))
                .select("user_id", F.col("prev2_seq").alias("first_seq"), F.col("prev2_ts_s").alias("first_ts"),
                        F.col("ts_s").alias("last_ts")))


RISE_OUTPUT = "sensor_id string, rise_ts long, alert_ts long"
RISE_STATE = ("has_prev boolean, prev double, deadline long, start long, "
              "buf_ts array<long>, buf_tie array<long>, buf_v array<double>")


def _rise_step(hold_s: int):
    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            has_prev, prev, deadline, start, b_ts, b_tie, b_v = state.get
            ts, tie, vals = list(b_ts), list(b_tie), list(b_v)
        else:
            has_prev, prev, deadline, start, ts, tie, vals = False, None, None, None, [], [], []
        for pdf in batches:
            ts.extend(pdf["ts_s"].tolist())
            tie.extend(pdf["line_no"].tolist())
            vals.extend(pdf["temperature"].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        order = sorted(range(len(ts)), key=lambda i: (ts[i], tie[i]))
        alerts, kept = [], []
        for i in order:
            t, v = ts[i], vals[i]
            if t >= watermark_s:
                kept.append(i)
                continue
            if deadline is not None and deadline <= t:
                alerts.append((start, deadline))
                deadline = None
            if has_prev:
                if v > prev and deadline is None:
                    deadline, start = int(t + hold_s), int(t)
                elif v < prev:
                    deadline = None
            has_prev, prev = True, float(v)
        # Every reading still to come is at or after the watermark, so a deadline it
        # has passed would fire before that reading: fire it now.
        if deadline is not None and deadline <= watermark_s:
            alerts.append((start, deadline))
            deadline = None
        state.update((has_prev, prev, deadline, start, [int(ts[i]) for i in kept], [int(tie[i]) for i in kept],
                      [float(vals[i]) for i in kept]))
        wakes = ([min(ts[i] for i in kept) + 1] if kept else []) + ([deadline] if deadline is not None else [])
        if wakes:
            state.setTimeoutTimestamp(max(int(min(wakes) * 1000), state.getCurrentWatermarkMs() + 1))
        if alerts:
            yield pd.DataFrame({"sensor_id": key_value[0], "rise_ts": [a for a, _ in alerts],
                                "alert_ts": [b for _, b in alerts]})

    return step


def rise_alerts_live(readings: DataFrame, hold_s: int = 10, lateness: str = "20 minutes") -> DataFrame:
    """Live sustained-rise alert over parsed readings (``sensor_id, ts_s, line_no, temperature``).

    Readings are applied per sensor in event order once the watermark passes
    them; a deadline fires when a later reading reaches it or the watermark
    passes it. The state holds the previous value, the pending deadline and
    the readings not yet released.
    """
    staged = (readings.select("sensor_id", "ts_s", "line_no", "temperature",
                              F.timestamp_seconds("ts_s").alias("_event_time"))
                      .withWatermark("_event_time", lateness))
    return staged.groupBy("sensor_id").applyInPandasWithState(
        _rise_step(hold_s), RISE_OUTPUT, RISE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


MEAN_OUTPUT = "line_no long, sensor_id string, ts_s long, temperature double, prior_mean double, label string"
MEAN_STATE = "n long, total double, buf_ts array<long>, buf_tie array<long>, buf_v array<double>"


def _mean_step(threshold: float):
    def step(key_value, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            n, total, b_ts, b_tie, b_v = state.get
            ts, tie, vals = list(b_ts), list(b_tie), list(b_v)
        else:
            n, total, ts, tie, vals = 0, 0.0, [], [], []
        for pdf in batches:
            ts.extend(pdf["ts_s"].tolist())
            tie.extend(pdf["line_no"].tolist())
            vals.extend(pdf["temperature"].tolist())
        watermark_s = state.getCurrentWatermarkMs() / 1000.0
        rows, kept = [], []
        for i in sorted(range(len(ts)), key=lambda i: (ts[i], tie[i])):
            if ts[i] >= watermark_s:
                kept.append(i)
                continue
            v = float(vals[i])
            if n > 0:
                mean = total / n
                label = "high" if v > mean + threshold else ("low" if v < mean - threshold else None)
                if label:
                    rows.append((int(tie[i]), key_value[0], int(ts[i]), v, mean, label))
            n, total = n + 1, total + v
        state.update((n, total, [int(ts[i]) for i in kept], [int(tie[i]) for i in kept],
                      [float(vals[i]) for i in kept]))
        if kept:
            wake = min(ts[i] for i in kept) + 1
            state.setTimeoutTimestamp(max(int(wake * 1000), state.getCurrentWatermarkMs() + 1))
        if rows:
            yield pd.DataFrame(rows, columns=["line_no", "sensor_id", "ts_s", "temperature", "prior_mean", "label"])

    return step


def mean_deviation_live(readings: DataFrame, threshold: float = 5.0, lateness: str = "20 minutes") -> DataFrame:
    """Live form of the mean-deviation alert: each reading against the mean of the sensor's earlier
    readings (flagged ones included), applied in event order; the state is a count and a sum."""
    staged = (readings.select("sensor_id", "ts_s", "line_no", "temperature",
                              F.timestamp_seconds("ts_s").alias("_event_time"))
                      .withWatermark("_event_time", lateness))
    return staged.groupBy("sensor_id").applyInPandasWithState(
        _mean_step(threshold), MEAN_OUTPUT, MEAN_STATE, "append", GroupStateTimeout.EventTimeTimeout)
