"""Mixes sources to target weights by weighted fair queueing.

The documents of a source are put in a fixed random order, and again for each
further pass over it. A document's virtual finish time is the source's words up to its
end over the source's weight. Taking documents by finish time until the
budget is spent gives every source its share, whatever the sizes of documents.

Defined results: a null text has no words; a null source is a source of its own
(the last); rows that repeat a document count each; where no document has
words, each is taken once; other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, materialised, read, whole_text

#: Each source's random order is cut into so many slices, which are summed up one by one.
SLICES = 4096


def _sized(docs: DataFrame) -> DataFrame:
    place = F.xxhash64(F.lit("mixing order"), F.col("doc_id"), F.col("text"))
    return docs.withColumns({"_size": F.regexp_count(whole_text(F.col("text")), F.lit(WORD)).cast("long"),
                             "_place": place, "_queue": F.struct(F.col("source"), F.pmod(place, F.lit(SLICES)).alias("slice"))})


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Targets by source from (source, size): shares by weight of all words, at most ``max_repeats`` times a source.

    Sources take the weights in turn, in order of their names, null last. What a source cannot take goes to
    the others by weight: all others stop at one common ratio of target to weight, the level.
    """
    n = len(weights)
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(n)) + 1
    most = F.lit(max_repeats) * F.col("source_size")
    by_fill = Window.orderBy(F.col("_most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
                   .withColumn("_most", most).withColumn("_level", level))
    # The level rises while sources fill up and falls from the first that doesn't.
    common = F.max("_level").over(everything)
    return ranked.select("source", "source_size", "weight", F.least(F.col("_most").cast("double"), common * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target``, ``_copies`` (0 to ``max_repeats``) and ``_finish``.

    ``_finish`` is the virtual finish time of the first copy; the next follows ``_source_size / _weight`` later.
    A copy is taken if more than half of it comes before the time at which the budget is spent.
    """
    sized = _sized(docs)
    slices = materialised(sized.groupBy("_queue").agg(F.sum("_size").alias("_sum")))
    targets = source_targets(slices.groupBy(F.col("_queue.source").alias("source")).agg(F.sum("_sum").alias("source_size")),
                             weights, max_repeats)
    before = Window.partitionBy("_queue.source").orderBy("_queue.slice").rowsBetween(Window.unboundedPreceding, -1)
    start = slices.select("_queue", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    source = F.struct("source").alias("_source")  # structs with nulls inside are equal
    known = (start.withColumn("_source", F.struct(F.col("_queue.source").alias("source")))
                  .join(targets.select(source, F.col("source_size").alias("_source_size"), F.col("weight").alias("_weight"),
                                       F.col("target").alias("_target")), "_source").drop("_source"))
    in_slice = Window.partitionBy("_queue").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = sized.withColumn("_words", F.sum("_size").over(in_slice)).join(known, "_queue")
    end = F.col("_start") + F.col("_words")
    passes = F.floor((F.col("_target") - end + F.col("_size") / 2) / F.col("_source_size")) + 1
    copies = F.when(F.col("_source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), passes))).otherwise(1)
    return queued.select(*docs.columns, "_size", "_source_size", "_weight", "_target", copies.cast("int").alias("_copies"),
                         (end / F.col("_weight")).alias("_finish"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed documents in training order: a row for each copy taken, sorted by virtual finish time over all partitions."""
    plan = mixing_plan(docs, weights, max_repeats).where(F.col("_copies") > 0)
    copies = plan.select("*", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("_pass"))
    time = F.col("_finish") + F.col("_pass") * F.col("_source_size") / F.col("_weight")
    return copies.orderBy(time, "doc_id").select(*docs.columns)


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target and the words that the mix takes of it."""
    plan = mixing_plan(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                       F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))
