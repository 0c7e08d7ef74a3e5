"""Rules that carry state from row to row, run in parallel over pieces of one key's rows.

The rule: a key accepts up to ``quota`` offers. The count ends ``expiry_s`` seconds after the last accepted
offer, or at once when a row clears it. That is a click quota, a period opened by a failed login (a quota of one
that a success clears), and a timer started by a rise (cleared by a fall).

State that depends on the last *accepted* row can't be stated as a window expression, and a busy key has no point at
which it surely resets. So each key's rows are cut into pieces of an hour, and the pieces are chained like a parallel scan:

1. Each piece is summed up as "state in, state out". Only states whose last accepted offer lies less than ``expiry_s``
   before the piece matter, so there are few, and their ways through the piece soon meet.
2. The summaries of a key, a few numbers each, are gone through in order, which gives every piece its state.
3. Each piece is done with the state that it starts with.

One key's work spreads over as many tasks as it has hours with rows; a task holds one piece at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_S = 3600


def blocks(t: np.ndarray, quota: int, expiry: int, count: int = 0, last: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
    """Goes through offers without a clearing row or a long gap between them, ``count`` of them accepted before, at ``last`` the latest.

    Yields per block its first offer, the ends of those accepted and refused, the number accepted so far and the time of the latest.
    """
    i = 0
    while i < len(t):
        end = min(i + quota - count, len(t))
        count += end - i
        last = int(t[end - 1]) if end > i else last
        refused = max(int(np.searchsorted(t, last + expiry)), end) if count == quota else end
        yield i, end, refused, count, last
        i, count = refused, 0


def ways_through(t: np.ndarray, quota: int, expiry: int, states: list[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """What each of ``states`` (count, last) becomes: the same two and the first offer of the last block, -1 if it was open before.

    Ways that come to the same block go on together.
    """
    known: dict[int, tuple[int, int, int]] = {}
    out = {}
    for state in states:
        way, after = [], (0, 0, -1)
        for i, _, _, count, last in blocks(t, quota, expiry, *state):
            started = i or not state[0]
            if started and i in known:
                after = known[i]
                break
            way += [i] if started else []
            after = count, last, i if started else -1
        known.update(dict.fromkeys(way, after))
        out[state] = after
    return out


class _Pieces:
    """Offers of many pieces, each cut into stretches where the count surely starts anew: after a clearing row or a long enough gap."""

    def __init__(self, pdf: pd.DataFrame, groups: list[str], ts: str, tie: str, offers: str, clears: str, expiry: int):
        piece = pdf.groupby(groups, sort=False, dropna=False).ngroup().to_numpy()
        self.rows = np.flatnonzero(pdf[offers].to_numpy(bool))
        cleared = np.flatnonzero(pdf[clears].to_numpy(bool))
        self.t, self.tie, self.piece = pdf[ts].to_numpy()[self.rows], pdf[tie].to_numpy()[self.rows], piece[self.rows]
        before = np.searchsorted(cleared, self.rows)
        anew = (np.diff(before) > 0) | (np.diff(self.piece) > 0) | (np.diff(self.t) >= expiry)
        self.starts = np.flatnonzero(np.r_[True, anew]) if len(self.rows) else np.empty(0, np.int64)
        self.ends = np.r_[self.starts[1:], len(self.rows)] if len(self.rows) else self.starts
        # Of each piece with offers: its first row, its first and last stretch, and whether a clearing row lies before or behind all offers.
        of = self.piece[self.starts]
        self.first = np.flatnonzero(np.r_[True, np.diff(of) > 0]) if len(of) else of
        self.last = np.r_[self.first[1:], len(of)] - 1 if len(of) else of
        begins = np.searchsorted(piece, of[self.first])
        ends = np.searchsorted(piece, of[self.first], side="right")
        self.row = begins
        self.cleared_first = before[self.starts[self.first]] > np.searchsorted(cleared, begins)
        self.cleared_last = np.searchsorted(cleared, ends) > before[self.ends[self.last] - 1]


def _whole_groups(staged: DataFrame, groups: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``fn`` over partitions sorted by ``groups``, many whole groups at a time; a group cut by a batch is held until it is whole."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for pdf in batches:
            pdf = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            if not len(pdf):
                continue
            ids = pdf.groupby(groups, sort=False, dropna=False).ngroup().to_numpy()
            start = int(np.searchsorted(ids, ids[-1]))
            if start:
                yield fn(pdf.iloc[:start])
            held = pdf.iloc[start:].reset_index(drop=True)
        if held is not None:
            yield fn(held)

    return staged.mapInPandas(run, schema)


def accept_offers(rows: DataFrame, keys: Sequence[str], ts: str, tie: str, offers: str, clears: str, quota: int, expiry_s: int) -> DataFrame:
    """The rows of ``rows`` that offer, each with ``accepted``, ``prior`` (offers accepted before it) and ``first`` (``tie`` of the first
    offer accepted together with it).

    ``ts`` holds whole seconds, ``tie`` a whole number that orders rows of one second; ``offers`` and ``clears`` are boolean columns.
    """
    if expiry_s > PIECE_S:
        raise ValueError(f"an expiry of up to {PIECE_S} seconds is supported")
    groups, kept = [*keys, "_piece"], [c for c in rows.columns if c not in (offers, clears)]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both passes read this one shuffle. Structs are equal where their nulls match, so the join meets the rows where they lie.
    dealt = rows.withColumn("_piece", F.floor(F.col(ts) / PIECE_S)).repartition(parts, F.struct(*groups))
    types = {f.name: f.dataType.simpleString() for f in dealt.schema}
    key_schema = ", ".join(f"{c} {types[c]}" for c in groups)

    def sum_up(pdf: pd.DataFrame) -> pd.DataFrame:
        """State in, state out, for pieces that a state reaches into or out of; most begin and end quietly."""
        p, out = _Pieces(pdf, groups, ts, tie, offers, clears, expiry_s), []
        begin = pdf["_piece"].to_numpy()[p.row] * PIECE_S
        opens = ~p.cleared_first & (p.t[p.starts[p.first]] < begin + expiry_s)
        closes = ~p.cleared_last & (p.t[p.ends[p.last] - 1] > begin + PIECE_S - 2 * expiry_s)
        for k in np.flatnonzero(closes).tolist():
            a, b, start = int(p.starts[p.last[k]]), int(p.ends[p.last[k]]), int(begin[k])
            states = [(0, 0)]
            if opens[k] and p.first[k] == p.last[k]:  # only then does the end depend on the beginning
                states += [(count, last) for last in range(max(int(p.t[a]) - expiry_s + 1, start - expiry_s), start) for count in range(1, quota + 1)]
            ways = [[*state, count, last, int(first >= 0), int(p.tie[a + max(first, 0)])]
                    for state, (count, last, first) in ways_through(p.t[a:b], quota, expiry_s, states).items()]
            out.append([*(pdf[c].iloc[p.row[k]] for c in groups), ways])
        # A piece that a state reaches into needs it, whatever becomes of it.
        out += [[*(pdf[c].iloc[p.row[k]] for c in groups), []] for k in np.flatnonzero(opens & ~closes).tolist()]
        return pd.DataFrame(out, columns=[*groups, "ways"])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        out, before, state = [], None, (0, 0, 0)
        for *key, ways in pdf.itertuples(index=False, name=None):
            if before is None or key[:-1] != before[:-1] or key[-1] != before[-1] + 1:
                state = (0, 0, 0)
            elif state[0]:
                out.append([*key, *state])
            known = {(int(w[0]), int(w[1])): [int(v) for v in w[2:]] for w in ways}
            count, last, new, first = known.get(state[:2]) or known.get((0, 0)) or (0, 0, 1, 0)
            state, before = (count, last, first if new else state[2]), key
        return pd.DataFrame(out, columns=[*groups, "_count", "_last", "_first"])

    def accept(pdf: pd.DataFrame) -> pd.DataFrame:
        p = _Pieces(pdf, groups, ts, tie, offers, clears, expiry_s)
        size = p.ends - p.starts
        place = np.arange(len(p.t)) - np.repeat(p.starts, size)
        prior, first = np.minimum(place, quota).astype(np.int32), np.repeat(p.tie[p.starts], size).astype(np.int64)
        state = pdf["_count"].to_numpy(float)[p.row]
        open_at = {int(p.first[k]): k for k in np.flatnonzero(~p.cleared_first & (state > 0)).tolist()}
        for s in np.union1d(np.flatnonzero(size > quota), np.array(list(open_at), np.int64)).tolist():
            a, b = int(p.starts[s]), int(p.ends[s])
            count, last, began = 0, 0, 0
            if s in open_at:
                count, last, began = (int(pdf[c].iloc[p.row[open_at[s]]]) for c in ("_count", "_last", "_first"))
                if p.t[a] >= last + expiry_s:
                    count = 0
            for i, end, refused, after, _ in blocks(p.t[a:b], quota, expiry_s, count, last):
                prior[a + i:a + end] = np.arange(after - (end - i), after)
                prior[a + end:a + refused] = quota
                first[a + i:a + refused] = p.tie[a + i] if i or not count else began
        answer = pdf[kept].iloc[p.rows].reset_index(drop=True)
        return answer.assign(accepted=prior < quota, prior=prior, first=first)

    staged = dealt.sortWithinPartitions(*groups, ts, tie)
    summaries = _whole_groups(staged, groups, sum_up, f"{key_schema}, ways array<array<long>>")
    by_key = summaries.repartition(parts, *keys).sortWithinPartitions(*groups)
    states = _whole_groups(by_key, list(keys), chain, f"{key_schema}, _count int, _last long, _first long")
    met = dealt.alias("d").join(states.alias("s"), F.struct(*[f"d.{c}" for c in groups]) == F.struct(*[f"s.{c}" for c in groups]), "left")
    started = met.select("d.*", "s._count", "s._last", "s._first").repartition(parts, *groups).sortWithinPartitions(*groups, ts, tie)
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", accepted boolean, prior int, first long"
    return _whole_groups(started, groups, accept, schema)
