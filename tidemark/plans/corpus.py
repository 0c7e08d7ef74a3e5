"""Jobs over the text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.aggregates import word_count as count_words
from tidemark.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated word over every document's whole text."""
    return count_words(read_table(spark, data_dir, "documents"), "text", " ")


WORD_COUNT_SQL = """
WITH w AS (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
SELECT word, count(*) AS cnt FROM w WHERE length(word) > 0 GROUP BY word
"""
