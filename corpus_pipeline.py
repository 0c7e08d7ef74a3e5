"""Turns raw documents into a mixed, tokenised training corpus.

Each stage reads what the stage before it kept and returns the columns of ``documents``,
but for the last, which returns token ids. ``run`` writes every stage's result as Parquet
beside the others in the folder that ``spark.checkpoint.dir`` names, so a stage that fails is repeated alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, line_dedup, mixing, ngram_join, toxicity
from tidemark.llm.common import materialised, read, whole_text
from tidemark.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    classifier = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return toxicity.score(docs, classifier, "_toxicity").where(F.col("_toxicity") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves lines that ten or more documents share only in the first of them; documents left without text go."""
    kept = line_dedup.drop_shared_lines(docs, min_docs=10, keep_first=True)
    emptied = (F.col("_n_dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    kept = kept.where(~F.coalesce(emptied, F.lit(False)))
    return kept.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones (five-word shingles, 0.8).

    Rows that repeat an id and its text are one document. Those without an id are told apart by their text.
    """
    by_text = F.shiftrightunsigned(F.xxhash64(whole_text(F.col("text"))), 2) + F.lit(1 << 62)  # after all usual ids
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), by_text))
    groups = ngram_join.similar_documents(named.select(F.col("_id").alias("doc_id"), "text"), words=5, percent=80)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id")).distinct()
    kept = named.join(copies, "_id", "left_anti")
    repeated = materialised(named.groupBy("_id").count().where(F.col("count") > 1).select("_id"))
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    once = kept.join(repeated, "_id", "left_semi").groupBy("doc_id", "text").agg(F.min(others).alias("_others")).select("doc_id", "text", "_others.*")
    return kept.join(repeated, "_id", "left_anti").select(*docs.columns).unionAll(once.select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources to their weights; documents of sources that get more than they hold come up to three times."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs).select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result for the ``documents`` in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{(checkpoint_dir(spark) or 'spark-warehouse').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
