"""Scores toxicity by non-negative positive-unlabelled learning.

Only confirmed toxic documents are taken as labelled; all other text is a mixture
that holds toxic documents too, in the share that the labels show (the class prior).
A linear classifier over the words and word beginnings of a document is trained with the
risk estimator that corrects for this mixture and never lets the clean part's risk
fall below zero.

The classifier is fitted on a bounded sample (``max_toxic`` and ``max_other`` documents
in a fixed random order) and then scores every whole text.

Defined results: a null or empty text gets the score of a text without known words;
without any toxic label all scores are 0; rows that repeat a document get equal
scores; other columns pass through untouched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import materialised, read

_LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that are features beside whole words.
_BEGINNINGS = (4, 5, 6)
_SIZE = "words 2^"


def _features(text: str | None) -> set[str]:
    words = set(_LETTERS.findall(text.lower())) if text else set()
    # Long texts hold more words that chance has tied to a label; their size as a feature makes up for it.
    size = f"{_SIZE}{len(words).bit_length()}"
    return words.union({size}, *({w[:n] + "*" for w in words if len(w) > n} for n in _BEGINNINGS))


@dataclass
class Classifier:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights[f] for f in self.weights.keys() & _features(text))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit(toxic: list[np.ndarray], other: list[np.ndarray], n_features: int, prior: float, steps: int = 400,
        rate: float = 0.05, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and bias from the feature numbers of toxic and of unlabelled documents.

    Risk: prior * loss(toxic as toxic) + max(0, loss(other as clean) - prior * loss(toxic as clean)),
    with the logistic loss. Where the second part falls below zero, its gradient is turned round.
    """
    docs = [*toxic, *other]
    doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    feature = np.concatenate(docs).astype(np.int64)
    is_toxic = np.arange(len(docs)) < len(toxic)
    w = np.zeros(n_features + 1)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        g = np.bincount(doc, w[feature], len(docs)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(g, -50, 50)))
        as_clean = np.logaddexp(0, g)
        clean_risk = as_clean[~is_toxic].mean() - prior * as_clean[is_toxic].mean()
        on_clean = np.where(is_toxic, -prior * p / len(toxic), p / len(other))
        on_toxic = np.where(is_toxic, prior * (p - 1) / len(toxic), 0)
        slope = on_toxic + on_clean if clean_risk >= 0 else -on_clean
        grad = np.append(np.bincount(feature, slope[doc], n_features) + decay * w[:-1], slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, max_toxic: int = 3000,
          max_other: int = 9000, max_features: int = 30_000) -> Classifier:
    """Fits the classifier on documents for which ``learn_from`` (a condition on ``doc_id``) holds."""
    usable = F.lit(True) if learn_from is None else learn_from
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    n_known, n_toxic = known.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    if not n_toxic:
        return Classifier({}, -50.0)
    order = F.xxhash64(F.lit("sample"), "doc_id")
    marked = known.where(F.col("toxic") == 1).select("doc_id").distinct().orderBy(order, "doc_id").limit(max_toxic).withColumn("_toxic", F.lit(True))
    rest = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id").orderBy(order, "doc_id").limit(max_other).distinct().withColumn("_toxic", F.lit(False))
    # Both samples are bounded, so they fit every executor.
    texts = materialised(docs.select("doc_id", "text").join(F.broadcast(marked.unionAll(rest)), "doc_id").select("_toxic", "text"))

    found = F.pandas_udf(lambda s: s.map(lambda t: [*_features(t)]), T.ArrayType(T.StringType()))
    counts = (texts.select("_toxic", F.explode(found("text")).alias("feature")).groupBy("feature")
                   .agg(F.count_if("_toxic").alias("toxic"), F.count_if(~F.col("_toxic")).alias("other")))
    sizes = dict(texts.groupBy("_toxic").count().collect())
    if not sizes.get(True) or not sizes.get(False):
        return Classifier({}, -50.0)
    # In units of what chance alone would vary.
    usual = (F.col("other") + 1) / (sizes[False] + 1)
    lift = (F.col("toxic") / sizes[True] - usual) / F.sqrt(usual / sizes[True])
    is_size = F.col("feature").startswith(_SIZE)
    chosen = [r[0] for r in counts.where(is_size | (F.col("toxic") >= 2) & (lift > 2)).orderBy(is_size.desc(), lift.desc(), "feature").limit(max_features).select("feature").collect()]
    number = {f: i for i, f in enumerate(chosen)}

    numbers = F.pandas_udf(lambda s: s.map(lambda t: sorted(number[f] for f in number.keys() & _features(t))), T.ArrayType(T.IntegerType()))
    sample = texts.select("_toxic", numbers("text").alias("features")).toPandas()
    rows = {k: sorted(map(np.asarray, v), key=lambda a: (len(a), a.tobytes())) for k, v in sample.groupby("_toxic")["features"]}
    weights, bias = fit(rows[True], rows[False], len(chosen), n_toxic / n_known if n_toxic < n_known else 0.5)
    return Classifier({f: float(w) for f, w in zip(chosen, weights) if abs(w) > 1e-3}, bias)


def score(docs: DataFrame, classifier: Classifier, name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each whole ``text`` is toxic."""

    def run(texts: pd.Series) -> pd.Series:
        return texts.map(classifier.score).astype(float)

    return docs.withColumn(name, F.pandas_udf(run, T.DoubleType())(F.coalesce("text", F.lit(""))))


def fold(folds: int) -> Column:
    """A document's part in a fixed split, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity by a classifier that has seen no label of the held-out fifth, and the decision at one half."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    classifier = train(docs, read(spark, folder, "labels"), fold(5) != 0)
    return score(docs, classifier, "score").select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                                                   (F.col("score") >= 0.5).cast("int").alias("predicted"))
