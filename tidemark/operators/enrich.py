"""Enrichment of facts from versioned dimension tables.

A dimension row is valid from its time until the next version of the same
key. Facts look up the version in effect at their own time (an as-of
lookup), expressed as an equality and/or match condition plus a range
condition on validity.

All lookups are equality joins, so Spark broadcasts a dimension where it is
small and shuffles where it is not, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_ranges(
    versions: DataFrame,
    keys: Sequence[str],
    valid_from: str,
    tie: str | None = None,
    valid_to: str = "valid_to",
) -> DataFrame:
    """Add ``valid_to``: the start of the key's next version (null for the last one).

    Exact copies (same keys and ``valid_from``) are merged first. With ``tie``,
    versions sharing a ``valid_from`` are ordered by it and the earlier one
    gets an empty range.
    """
    order = [F.col(valid_from)] + ([F.col(tie)] if tie else [])
    deduped = versions if tie else versions.dropDuplicates([*keys, valid_from])
    w = Window.partitionBy(*keys).orderBy(*order)
    return deduped.withColumn(valid_to, F.lead(valid_from).over(w))


def in_effect(fact_time: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    return (fact_time >= F.col(valid_from)) & (F.col(valid_to).isNull() | (fact_time < F.col(valid_to)))


def best_substring_rule(
    facts: DataFrame,
    rules: DataFrame,
    fact_id: str,
    text_col: str,
    rule_key: str,
    fact_time: str,
    rank_cols: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """For each fact, the best rule in effect at ``fact_time`` whose key occurs in ``text_col``.

    ``rules`` carry ``valid_from``/``valid_to``; ``rank_cols`` order candidates
    (smallest wins); ``keep`` names rule columns to return. Facts without a
    rule are dropped.

    A rule is looked up by its key's beginning, cut to the largest power of two that fits. So
    a fact emits its distinct substrings of a few lengths only, whatever the number of rules, and the
    keys that begin like one of them are compared in full. An empty rule key occurs in every text.
    """
    begins = F.when(F.length(rule_key) > 0, F.floor(F.pow(F.lit(2), F.floor(F.log2(F.length(rule_key)))))).otherwise(F.lit(0)).cast("int")
    keyed = rules.withColumn("_begin", F.substring(F.col(rule_key), F.lit(1), begins))
    lengths = keyed.agg(F.collect_set(F.length("_begin"))).scalar()
    sized = facts.select(fact_id, fact_time, text_col, lengths.alias("_lengths"))
    sized = sized.select(fact_id, fact_time, text_col, F.explode("_lengths").alias("_n"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text_col) - F.col("_n") + 1, F.lit(1)))
    pieces = F.transform(starts, lambda i: F.substring(F.col(text_col), i, F.col("_n")))
    exploded = sized.select(fact_id, fact_time, text_col, F.explode(F.array_distinct(pieces)).alias("_piece"))
    matched = exploded.join(keyed, F.col("_piece") == F.col("_begin")).where(F.contains(F.col(text_col), F.col(rule_key)) & in_effect(F.col(fact_time)))
    best = F.min(F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(rank_cols)], *[F.col(k) for k in keep]))
    picked = matched.groupBy(fact_id).agg(best.alias("_best"))
    return picked.select(fact_id, *[F.col("_best")[k].alias(k) for k in keep])


def asof_lookup(facts: DataFrame, dim: DataFrame, fact_time: str, on: Column) -> DataFrame:
    """Join each fact with the dimension rows that match ``on``, an equality of keys, and are in effect at ``fact_time``."""
    return facts.join(dim, on & in_effect(F.col(fact_time)))
