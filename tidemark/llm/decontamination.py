"""Finds passages of benchmark items in documents, by a set join that filters on rare shingles.

An item is cut into windows of ten words; a document that holds a window holds all of its
five-word shingles. So it is enough to join on one of them, the rarest over all documents (the
window's prefix when its shingles are ordered by rarity, as nothing less than full overlap
counts). The place of that shingle fixes where the window would begin and end in the document,
and only such places are compared shingle by shingle with the window.

The texts are read once. From then on there are only the documents' shingles that some
item may have too, as told by a bitmap of bounded size.

Defined results: a null or empty text has no words and is clean; an item without words occurs nowhere; an item of
fewer words than a window is one window; rows that repeat a document's id are answered
each, rows that repeat an item's id are one item; an item with a null id marks words, but isn't named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bitmap_has, bitmap_of, materialised, read
from tidemark.llm.shingles import NOT_ALPHANUMERIC, run_hashes, word_hashes

#: Words in a shingle, and texts hashed together.
SHINGLE, _TEXTS = 5, 100


def _windows(benchmark: DataFrame, words: int) -> DataFrame:
    """(item_id, words, tokens): every item's windows with the hashes of their shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                word, _ = word_hashes([text], NOT_ALPHANUMERIC)
                size = min(words, len(word))
                if not size:
                    continue
                shingles = run_hashes(word, min(SHINGLE, size)).view(np.int64)
                windows = np.lib.stride_tricks.sliding_window_view(shingles, size - min(SHINGLE, size) + 1)
                for start in range(0, len(windows), 10_000):
                    part = windows[start: start + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(part), pa.int64()), pa.array([size] * len(part), pa.int32()),
                         pa.array(list(part), pa.list_(pa.int64()))], names=["item_id", "words", "tokens"])

    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return items.mapInArrow(run, "item_id long, words int, tokens array<long>").distinct()


def _marks(docs: DataFrame, sizes: list[int], bitmap: np.ndarray) -> DataFrame:
    """Per document its number of words and those of its runs of ``sizes`` words that the bitmap knows, by size and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                word, ends = word_hashes(part.column("text").to_pylist(), NOT_ALPHANUMERIC)
                starts = np.r_[0, ends[:-1]]
                texts, places, tokens = [], [], []
                for size in sizes:
                    token = run_hashes(word, size)
                    at = np.flatnonzero(bitmap_has(bitmap, token))
                    text = np.searchsorted(ends, at, side="right")
                    inside = at + size <= ends[text]
                    at, text = at[inside], text[inside]
                    texts.append(text)
                    places.append(at - starts[text])
                    tokens.append(token[at].view(np.int64))
                text = np.concatenate(texts)
                order = np.argsort(text, kind="stable")
                borders = pa.array(np.searchsorted(text[order], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ends - starts, pa.int64()),
                     pa.ListArray.from_arrays(borders, pa.array(np.concatenate(places)[order], pa.int64())),
                     pa.ListArray.from_arrays(borders, pa.array(np.concatenate(tokens)[order], pa.int64()))],
                    names=["doc_id", "n_words", "places", "tokens"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<long>, tokens array<long>")
    return found.withColumn("row", F.monotonically_increasing_id())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, words: int = 10) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window of ``benchmark``), ``passages``
    (where the windows begin and end, in words) and ``items`` (ids of the items that they come from, in order)."""
    windows = materialised(_windows(benchmark, words).withColumn("window", F.xxhash64("tokens", "words")))
    shingles = windows.select(F.explode("tokens").alias("token"), F.least("words", F.lit(SHINGLE)).alias("size")).distinct()
    sizes = {r["size"]: r["count"] for r in shingles.groupBy("size").count().collect()}
    marks = materialised(_marks(docs, sorted(sizes) or [SHINGLE], bitmap_of(shingles.select("token"), sum(sizes.values()))))

    placed = marks.select("row", F.size("tokens").alias("n"), F.posexplode("tokens").alias("at", "token"))
    counts = placed.groupBy("token").agg(F.count("*").alias("count"))
    distinct = windows.select("window", "tokens").dropDuplicates(["window"])
    ranked = distinct.select("window", "tokens", F.posexplode("tokens").alias("offset", "token")).join(counts, "token")
    # A window with a shingle that no document has occurs nowhere.
    prefixes = (ranked.groupBy("window").agg(F.min(F.struct("count", "offset", "token")).alias("rarest"), F.first("tokens").alias("tokens"),
                                             F.count("*").alias("known"))
                      .where(F.col("known") == F.size("tokens")).select("window", "tokens", "rarest.offset", "rarest.token"))
    first = F.col("at") - F.col("offset")
    fits = (first >= 0) & (first + F.size("tokens") <= F.col("n"))
    possible = (placed.join(materialised(prefixes), "token").where(fits)
                      .groupBy("row").agg(F.collect_list(F.struct(first.alias("first"), "window", F.col("tokens").alias("wanted"))).alias("possible")))

    def occurs(c):
        size = F.size(c.wanted)
        in_a_row = F.get("places", c.first + size - 1) - F.get("places", c.first) == size - 1
        return in_a_row & (F.slice("tokens", c.first + 1, size) == c.wanted)

    lengths = windows.select("window", "words").distinct()
    found = (possible.join(marks.select("row", "places", "tokens"), "row")
                     .select("row", F.explode(F.filter("possible", occurs)).alias("c"), "places")
                     .select("row", "c.window", F.get("places", F.col("c.first")).alias("start")))
    found = materialised(found.join(lengths, "window").select("row", "window", "start", (F.col("start") + F.col("words")).alias("end")))
    passages = found.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("passages"))
    named = (found.select("row", "window").distinct().join(windows.select("window", "item_id").distinct(), "window")
                  .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))

    def further(state, p):
        new = F.greatest(p.end - F.greatest(p.start, state.end), F.lit(0))
        return F.struct(F.greatest(p.end, state.end).alias("end"), (state.hit + new).alias("hit"))

    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))
    hit = F.aggregate("passages", none, further, lambda state: state.hit)
    every = marks.select("row", "doc_id", "n_words").join(passages.withColumn("n_hit", hit), "row", "left").join(named, "row", "left")
    return every.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                        F.coalesce("passages", F.array().cast("array<struct<start:long,end:long>>")).alias("passages"),
                        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words that lie in 10-word windows of benchmark items, and a digest of these items' ids."""
    found = benchmark_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark").select("item_id", "text"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
