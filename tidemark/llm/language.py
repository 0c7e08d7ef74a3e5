"""Tells languages apart with a small convolutional network over bytes.

A text is cut into fixed-length windows of UTF-8 bytes. Filters of several widths run over
a window, the strongest answer of each filter counts, and a softmax layer turns these into
probabilities, which are averaged over all windows of the text. The network is trained in
numpy on a bounded sample (``per_language`` texts of each language in a fixed random order,
``windows`` windows of each); it then reads every whole text.

Defined results: a null text or one without a letter is ``und`` with score 0, as is every text
where no language is labelled; rows that repeat a document get equal answers; other columns pass through untouched.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read
from tidemark.llm.toxicity import fold

#: Bytes in a window, widths of filters and filters of each width, numbers that describe a byte.
WINDOW, WIDTHS, FILTERS, DEPTH = 128, (2, 3, 4), 12, 8
_ASCII_LETTER = re.compile("[A-Za-z]")
UNKNOWN = "und"


def cut(text: str) -> np.ndarray:
    """All windows of a text, the last one filled up with zeros."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = np.zeros(max(1, -(-len(raw) // WINDOW)) * WINDOW, np.uint8)
    out[: len(raw)] = raw
    return out.reshape(-1, WINDOW)


def has_letter(text: str) -> bool:
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text))


@dataclass
class Network:
    languages: list[str]
    weights: list[np.ndarray]  # bytes, filters (narrow ones end in zeros), their bias, output layer, its bias

    def features(self, windows: np.ndarray, places: bool = False):
        """The strongest answer of each filter per window; with ``places`` also where it was and what each filter saw."""
        described, filters, bias = self.weights[:3]
        seen = np.lib.stride_tricks.sliding_window_view(described[windows], WIDTHS[-1], axis=1)
        seen = seen.transpose(0, 1, 3, 2).reshape(len(windows), -1, WIDTHS[-1] * DEPTH)
        answers = seen @ filters
        if not places:
            return np.maximum(answers.max(axis=1) + bias, 0)
        at = answers.argmax(axis=1)
        best = np.take_along_axis(answers, at[:, None], axis=1)[:, 0] + bias
        return np.maximum(best, 0), at, np.take_along_axis(seen, at[:, :, None], axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = self.features(windows) @ self.weights[3] + self.weights[4]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        cuts = [cut(t) for t in texts]
        windows = np.concatenate(cuts)
        chances = np.concatenate([self.probabilities(windows[i:i + 256]) for i in range(0, len(windows), 256)])
        starts = np.cumsum([0, *map(len, cuts[:-1])])
        mean = np.add.reduceat(chances, starts) / np.array([len(c) for c in cuts])[:, None]
        best = mean.argmax(axis=1)
        return [self.languages[b] for b in best], mean[np.arange(len(mean)), best].astype(float).clip(0, 1).tolist()


def fit(windows: np.ndarray, language: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.005, seed: int = 0) -> Network:
    """Trains a network with Adam; the gradient flows only through each filter's strongest place."""
    rng = np.random.default_rng(seed)
    n = len(WIDTHS) * FILTERS
    mask = np.concatenate([np.repeat([[1.0] * w * DEPTH + [0.0] * (WIDTHS[-1] - w) * DEPTH], FILTERS, axis=0) for w in WIDTHS]).T
    weights = [rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, 0.3, mask.shape) * mask, np.zeros(n), rng.normal(0, 0.1, (n, len(languages))), np.zeros(len(languages))]
    net = Network(languages, [w.astype(np.float32) for w in weights])
    mean, square, step = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 128):
            rows, step = order[start:start + 128], step + 1
            x = windows[rows]
            hidden, at, seen = net.features(x, places=True)
            out = hidden @ net.weights[3] + net.weights[4]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            error = out / out.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), language[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights[3].T) * (hidden > 0)
            on_bytes = np.zeros_like(net.weights[0])
            spread = (back[:, :, None] * net.weights[1].T[None]).reshape(len(rows), n, WIDTHS[-1], DEPTH)
            places = at[:, :, None] + np.arange(WIDTHS[-1])
            np.add.at(on_bytes, x[np.arange(len(rows))[:, None, None], places], spread)
            grads = [on_bytes, np.einsum("rf,rfd->df", back, seen) * mask, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for i, g in enumerate(grads):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                net.weights[i] -= (rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def train(docs: DataFrame, learn_from: Column | None = None, per_language: int = 600, windows: int = 4) -> Network | None:
    """A network for the languages in ``lang`` of documents for which ``learn_from`` holds; none without such."""
    known = docs.where((F.lit(True) if learn_from is None else learn_from) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64(F.lit("sample"), "doc_id"), "doc_id"))
    chosen = known.select("doc_id", "lang", turn.alias("_turn")).where(F.col("_turn") <= per_language).select("doc_id", "lang").distinct()

    def some(texts: pd.Series) -> pd.Series:
        def pick(text: str) -> bytes:
            all_windows = cut(text)
            return all_windows[np.linspace(0, len(all_windows) - 1, min(windows, len(all_windows))).astype(int)].tobytes()

        return texts.map(lambda t: pick(t) if has_letter(t) else None)

    parts = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    rows = parts.select("lang", F.pandas_udf(some, T.BinaryType())("text").alias("windows")).dropna().toPandas().sort_values(["lang", "windows"])
    if rows.empty:
        return None
    languages = sorted(set(rows["lang"]))
    cuts = [np.frombuffer(w, np.uint8).reshape(-1, WINDOW) for w in rows["windows"]]
    number = np.repeat([languages.index(x) for x in rows["lang"]], [len(c) for c in cuts])
    # Few windows are gone through more often.
    total = sum(map(len, cuts))
    return fit(np.concatenate(cuts), number, languages, epochs=max(6, min(60, 30_000 // total)))


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, by the whole ``text`` alone."""

    def run(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": [0.0] * len(texts)})
        rows = [i for i, t in enumerate(texts) if network and t and has_letter(t)]
        for start in range(0, len(rows), 100):
            part = rows[start:start + 100]
            out.loc[part, "lang"], out.loc[part, "score"] = network.predict([texts.iloc[i] for i in part])
        return out

    answer = F.pandas_udf(run, T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))("text")
    return docs.withColumn("_answer", answer).select(*docs.columns, F.col("_answer.lang").alias("lang_pred"), F.col("_answer.score").alias("lang_score"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its language by a network that has not seen the held-out third."""
    docs = read(spark, folder, "documents").select("doc_id", "lang", "text")
    network = train(docs, fold(3) != 1)
    return identify(docs.select("doc_id", "text"), network).select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
