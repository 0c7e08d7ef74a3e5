"""General aggregates: word counts, weighted means, changelogs, record counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def word_count(texts: DataFrame, text_col: str, separator: str = " ") -> DataFrame:
    """Occurrences of each word, words being the non-empty pieces between separators.

    Only ``separator`` splits (other white space stays inside words); words
    compare exactly. The split, explode and count run per partition and
    combine map-side before the shuffle, so a corpus of long documents never
    ships raw tokens more than once per partition and word.
    """
    pieces = F.split(F.col(text_col), _literal_regex(separator), -1)
    words = texts.select(F.explode(pieces).alias("word")).where(F.length("word") > 0)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch for ch in text)


def weighted_mean(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """``weight_sum`` and ``weighted_mean = sum(value * weight) / weight_sum`` per key
    (null at zero total weight). A plain aggregate: partial sums combine map-side."""
    total_w = F.sum(F.col(weight)).cast("long")
    return df.groupBy(*keys).agg(
        total_w.alias("weight_sum"),
        (F.sum(F.col(value) * F.col(weight)) / F.nullif(F.sum(F.col(weight)), F.lit(0))).alias("weighted_mean"))


def count_rows(df: DataFrame, name: str, predicates: dict[str, Column] | None = None) -> tuple[DataFrame, Observation]:
    """Attach counters to a DataFrame that are read once after an action has run it.

    Returns the pass-through DataFrame and an ``Observation`` whose ``get``
    holds ``rows`` plus one count per predicate. Counting happens inside the
    job's own tasks, without a second pass over the data.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    for key, pred in (predicates or {}).items():
        metrics.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(key))
    return df.observe(obs, *metrics), obs
