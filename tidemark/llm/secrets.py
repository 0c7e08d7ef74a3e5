"""Finds secrets with a linear-chain conditional random field over tokens.

Plain patterns find the well-known forms. A random field, trained in numpy on a bounded
sample in which those patterns mark the secrets, tags each token of every text as secret begin,
inside or outside by its shape, the words beside it and how much of the text looks like code. What it
finds beside the patterns' spans is added; theirs all stay.

Only tokens that could be part of a secret on the best path are decoded by Viterbi: a token whose
score for outside is further ahead than any change of transitions can make up for is outside.

Defined results: a null or empty text has no spans; without examples of secrets the patterns
work alone; rows that repeat a document get equal answers; other columns pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import materialised, read

_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_NAMED = re.compile("password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
KINDS = ("assign", "access", "hex", "field")
#: Tags, and the sizes of the feature groups: token shape, kind of neighbour, text.
OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES, NEIGHBOURS, TEXTS = 7 * 32, 8, 4

Span = tuple[int, int, int]  # start, end, number of the kind


def pattern_spans(text: str) -> list[Span]:
    """Spans of the well-known forms, by start and kind."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    return sorted(spans + [(*m.span(), 2) for m in _HEX.finditer(text)])


def _describe(token: str) -> tuple[int, int]:
    """Numbers of a token's shape (length, letters, digits, signs) and of its kind as a neighbour."""
    n = len(token)
    size = 0 if n < 4 else 1 if n < 8 else 2 if n < 12 else 3 if n < 16 else 4 if n < 24 else 5 if n < 40 else 6
    digits = 0 if token.isalpha() else sum(map(str.isdigit, token))
    named = _NAMED.search(token) is not None
    # Capitals only count within a word, not at its start.
    flags = (digits > 0) | (digits * 5 >= n and digits > 1) << 1 | (token[1:] != token[1:].lower()) << 2 | any(c in token for c in "=:_/+") << 3 | named << 4
    kind = 1 if token in ("=", ":", ":=") else 2 if named else 3 if token[-1] in "=:" else 4 if digits else 5 if n < 4 else 6 if token[-1] in ".,;" else 7
    return size * 32 + flags, kind


class _Describer(dict):
    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        shape, kind = _describe(token)
        self[token] = code = shape * NEIGHBOURS + kind
        return code


def _codes(tokens: list[str], describe: _Describer) -> np.ndarray:
    """Four feature numbers per token, of one table of weights."""
    code = np.fromiter(map(describe.__getitem__, tokens), np.int64, len(tokens))
    shape, kind = code // NEIGHBOURS, code % NEIGHBOURS
    coded = int(min(TEXTS - 1, np.count_nonzero(shape % 2) * 50 // len(tokens)))  # by the share of tokens with digits
    edge = np.zeros(1, np.int64)
    return np.stack([shape, SHAPES + np.r_[edge, kind[:-1]], SHAPES + NEIGHBOURS + np.r_[kind[1:], edge],
                     np.full(len(tokens), SHAPES + 2 * NEIGHBOURS + coded)], axis=1)


@dataclass
class Field:
    weights: np.ndarray  # feature, tag
    steps: np.ndarray  # tag, next tag

    def tags(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Runs of tokens (first, end) that the best path tags as one secret."""
        scores = self.weights[codes].sum(axis=1)
        lead = scores[:, 1:].max(axis=1) - scores[:, OUTSIDE]
        # What two steps, to a token and on from it, can gain at most by its not being outside.
        gain = (self.steps.max(axis=1)[:, None] + self.steps.max(axis=0)[None] - self.steps[:, OUTSIDE][:, None] - self.steps[OUTSIDE][None]).max()
        possible = np.flatnonzero(lead > -gain)
        out = []
        for run in np.split(possible, np.flatnonzero(np.diff(possible) > 1) + 1) if possible.size else []:
            total, back = self.steps[OUTSIDE] + scores[run[0]], []
            for t in run[1:]:
                ways = total[:, None] + self.steps
                back.append(ways.argmax(axis=0))
                total = ways.max(axis=0) + scores[t]
            path = [int((total + self.steps[:, OUTSIDE]).argmax())]
            for b in reversed(back):
                path.append(int(b[path[-1]]))
            for t, tag in zip(run.tolist(), reversed(path)):
                if tag == INSIDE and out and out[-1][1] == t:
                    out[-1] = out[-1][0], t + 1
                elif tag != OUTSIDE:
                    out.append((t, t + 1))
        return out


def fit(codes: np.ndarray, tags: np.ndarray, steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Maximises the likelihood of tagged token runs of equal length, by forward and backward sums and Adam."""
    n, length = tags.shape
    size = SHAPES + 2 * NEIGHBOURS + TEXTS
    w = np.zeros(size * 3 + 9)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    flat = codes.transpose(1, 0, 2).reshape(length * n, -1)
    truth = np.eye(3)[tags.T]  # place, run, tag
    moves = np.einsum("tni,tnj->ij", truth[:-1], truth[1:])
    for step in range(1, steps + 1):
        table, move = w[:-9].reshape(size, 3), np.exp(w[-9:].reshape(3, 3))
        scores = table[flat].sum(axis=1).reshape(length, n, 3)
        chance = np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, behind = chance.copy(), np.ones_like(chance)  # each place's sums are scaled to 1
        for t in range(1, length):
            ahead[t] *= ahead[t - 1] @ move
            ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
        for t in range(length - 1, 0, -1):
            behind[t - 1] = (chance[t] * behind[t]) @ move.T
            behind[t - 1] /= behind[t - 1].sum(axis=1, keepdims=True)
        both = ahead * behind
        error = both / both.sum(axis=2, keepdims=True) - truth
        after = chance[1:] * behind[1:]
        whole = ((ahead[:-1] @ move) * after).sum(axis=2, keepdims=True)
        pairs = np.einsum("tni,tnj->ij", ahead[:-1] / whole, after, optimize=True) * move
        by_feature = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, :, k].ravel(), flat.shape[1]), size) for k in range(3)], axis=1)
        grad = np.r_[by_feature.ravel(), (pairs - moves).ravel()] / n + decay * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Field(w[:-9].reshape(size, 3), w[-9:].reshape(3, 3))


def train(docs: DataFrame, with_secrets: int = 1500, others: int = 1500, around: int = 8) -> Field | None:
    """Fits a field on a bounded sample of texts in a fixed random order; none if no text holds a known form."""
    order = F.xxhash64(F.lit("sample"), "text")
    known = F.pandas_udf(lambda texts: texts.map(lambda t: bool(pattern_spans(t))), T.BooleanType())("text")
    # One pass over the texts; both draws then read only these two columns.
    ids = materialised(docs.where(F.col("text").isNotNull()).select(order.alias("_order"), known.alias("_known")))
    chosen = ids.where("_known").orderBy("_order").limit(with_secrets).unionAll(ids.where("not _known").orderBy("_order").limit(others)).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe, wide = _Describer(), 2 * around + 1
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                places = [m.span() for m in _TOKEN.finditer(text)]
                if len(places) < wide:
                    continue
                codes, tags = _codes([text[a:b] for a, b in places], describe), np.zeros(len(places), np.int8)
                ends = np.array([b for _, b in places])
                for start, end, _ in reversed(pattern_spans(text)):
                    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
                    tags[first:last + 1] = INSIDE
                    tags[first] = BEGIN
                centers = [*np.flatnonzero(tags == BEGIN)[:5], len(places) // 2, len(places) // 5]
                for c in centers:
                    a = int(min(max(0, c - around), len(places) - wide))
                    out.append((codes[a:a + wide].astype("<i8").tobytes(), tags[a:a + wide].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.binary()) for i in (0, 1)], names=["codes", "tags"])

    texts = docs.withColumn("_order", order).join(F.broadcast(chosen.select("_order")), "_order").select("text")
    rows = texts.mapInArrow(run, "codes binary, tags binary").distinct().toPandas().sort_values(["codes", "tags"])
    tags = np.array([np.frombuffer(t, np.int8) for t in rows["tags"]])
    if not tags.any():
        return None
    codes = np.array([np.frombuffer(c, "<i8").reshape(tags.shape[1], -1) for c in rows["codes"]])
    return fit(codes, tags.astype(np.int64))


def find_spans(text: str, field: Field | None, describe: _Describer) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those with the field's further ones."""
    base = pattern_spans(text)
    tokens = _TOKEN.findall(text) if field else []
    runs = field.tags(_codes(tokens, describe)) if tokens else []
    if not runs:
        return base, base
    places = [m.span() for m in _TOKEN.finditer(text)]
    more = [(places[a][0], places[b - 1][1], 3) for a, b in runs]
    return base, sorted(base + [s for s in more if not any(s[0] < b[1] and b[0] < s[1] for b in base)])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def find_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """``docs`` with ``pattern_spans`` and ``spans``: kind:start:end in code points, end exclusive, joined by commas."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        describe = _Describer()
        for texts in batches:
            found = [tuple(map(_written, find_spans(t.as_py() or "", field, describe))) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["base", "spans"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    answer = F.arrow_udf(run, "base string, spans string")("text")
    return docs.withColumn("_found", answer).select(*docs.columns, F.col("_found.base").alias("pattern_spans"), F.col("_found.spans").alias("spans"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each known form, the digest of their spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(docs))
    count = lambda kind: F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
