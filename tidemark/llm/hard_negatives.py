"""Mines hard negatives with an inverted multi-index: rows of another label that score almost as high as an anchor's positives.

A vector is cut into two halves, each with a codebook of its own, fitted on a bounded sample. A pair of
codes is a cell. An anchor's highest possible score with a cell is the sum of two half scores, each
with the code's center plus the anchor's length times the radius around it. The multi-sequence
heap gives cells by falling sums, without listing all pairs. An anchor stops when each of
its windows is certain: filled with scores that no open cell can reach, or above all open cells.

Rows are dealt to shards of bounded size, by groups of labels, so that the search for positives meets only
shards with the anchor's label. Blocks of anchors go through the shards and take their best scores along.

Defined results: rows without a label, vectors that are null, empty or hold null or non-finite components, and vectors of another
length than most of the sample take no part. Equal rows with the same id are one row; an id that comes with several
vectors asks once, with the smallest of its rows. An anchor never finds its own id. Equal scores go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import materialised
from tidemark.llm.vectors import draw, finite

#: Rows in a shard, anchors in a block, shards that one task goes through, codes for half a vector, sampled vectors, groups of labels,
#: and rows that an anchor scores before it looks whether it may stop.
SHARD, ANCHORS, RUN, CODES, SAMPLE, LABELS, STEP = 16_384, 512, 8, 16, 8192, 64, 1024


def fit_codes(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Centers of half vectors by k-means."""
    distinct = np.unique(x, axis=0)
    centers = distinct[np.random.default_rng(seed).permutation(len(distinct))[:CODES]]
    for _ in range(12):
        near = nearest_code(x, centers)
        centers = np.array([x[near == i].mean(axis=0) if (near == i).any() else c for i, c in enumerate(centers)])
    return centers


def nearest_code(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (x @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)


class Index:
    """A shard's rows in the order of their cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, books: list[np.ndarray]):
        halves = np.array_split(x, [len(books[0][0])], axis=1)
        codes = [nearest_code(h, b) for h, b in zip(halves, books)]
        self.books, self.radii = books, []
        for half, book, code in zip(halves, books, codes):
            away = np.sqrt(((half - book[code]) ** 2).sum(axis=1))
            radius = np.full(len(book), -1.0)  # no row has this code
            np.maximum.at(radius, code, away)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(highest possible score, start, end) of all cells with rows, by falling score."""
        ways = []
        for half, book, radius in zip(np.array_split(query, [len(self.books[0][0])]), self.books, self.radii):
            score = book @ half + np.sqrt(half @ half) * radius
            score += 1e-9 * (1 + np.abs(score))  # never too low by rounding
            used = np.flatnonzero(radius >= 0)
            used = used[np.argsort(-score[used])]
            ways.append((used.tolist(), score[used].tolist()))
        (codes, first), (others, second) = ways
        width, heap = len(self.books[1]), [(-first[0] - second[0], 0, 0)]
        while heap:
            most, i, j = heapq.heappop(heap)
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = codes[i] * width + others[j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                yield -most, start, end

    def improve(self, query: np.ndarray, own: int, label: int, same: bool, windows: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        """Improves the best ``scores`` and ``found`` ids in each window (lowest and highest of 100 times the score), best first."""
        least = np.maximum(windows[:, 0] / 100, scores[:, -1]).min()
        rows, size = [], 0
        for most, start, end in self.cells(query):
            if most < least:
                break
            rows.append(np.arange(start, end))
            size += end - start
            if size >= STEP:
                self._score(np.concatenate(rows), query, own, label, same, windows, scores, found)
                least = np.maximum(windows[:, 0] / 100, scores[:, -1]).min()
                rows, size = [], 0
        if rows:
            self._score(np.concatenate(rows), query, own, label, same, windows, scores, found)

    def _score(self, rows, query, own, label, same, windows, scores, found) -> None:
        rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != own)]
        score, ids = self.x[rows] @ query, self.ids[rows]
        for w, (low, high) in enumerate(windows):
            new = (score >= scores[w, -1]) & (100 * score >= low) & (100 * score <= high)
            if new.any():
                all_scores, all_ids = np.r_[scores[w], score[new]], np.r_[found[w], ids[new]]
                top = np.lexsort((all_ids, -all_scores))[: scores.shape[1]]
                scores[w], found[w] = all_scores[top], all_ids[top]


_SHARD_ROW = "run long, shard long, ids binary, labels binary, vectors binary"


def _shards(rows: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Rows packed into shards, and the number of runs of shards for each group of labels."""
    sizes = {r["label_group"]: r["count"] for r in rows.groupBy("label_group").count().collect()}
    runs = {g: -(-n // (SHARD * RUN)) for g, n in sizes.items()}
    shards = F.create_map(*(F.lit(v) for g, n in sizes.items() for v in (g, -(-n // SHARD)))) if sizes else F.create_map(F.lit(0), F.lit(1))

    def pack(table: pa.Table) -> pa.Table:
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        x = table.column("embedding").combine_chunks().values.to_numpy().reshape(len(ids), -1)
        if len(np.unique(ids)) < len(ids):  # equal rows with the same id are one
            once = list({(i, label, v.tobytes()): n for n, (i, label, v) in enumerate(zip(ids.tolist(), labels.tolist(), x))}.values())
            ids, labels, x = ids[once], labels[once], x[once]
        group, shard = table.column("label_group")[0].as_py(), table.column("shard")[0].as_py()
        return pa.table([pa.array([group * (1 << 32) + shard // RUN], pa.int64()), pa.array([shard], pa.int64()),
                         *(pa.array([part.tobytes()], pa.binary()) for part in (ids, labels, x))], names=[c.split()[0] for c in _SHARD_ROW.split(", ")])

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.element_at(shards, F.col("label_group"))))
    return materialised(dealt.groupBy("label_group", "shard").applyInArrow(pack, _SHARD_ROW)), runs


_FOUND = "anchor_id long, window int, vec_id long, score double"


def _search(anchors: DataFrame, shards: DataFrame, runs: dict[int, int], books: list[np.ndarray], same: bool, k: int) -> DataFrame:
    """The best ``k`` rows of the same or of other labels in each window of every row of ``anchors`` (vec_id, label, label_group, embedding, windows)."""
    every = [g * (1 << 32) + r for g, n in runs.items() for r in range(n)]
    if same:
        own = F.create_map(*(F.lit(v) for g, n in runs.items() for v in (g, n)))
        where = F.sequence(F.lit(0).cast("long"), F.element_at(own, F.col("label_group")).cast("long") - 1)
        where = F.transform(where, lambda r: F.col("label_group") * F.lit(1 << 32) + r)
    else:
        where = F.array(*map(F.lit, every))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-anchors.count() // ANCHORS))))

    def pack(table: pa.Table) -> pa.Table:
        return pa.table([table.column("block").slice(0, 1), table.column("label_group").slice(0, 1),
                         pa.array([table.drop_columns(["block", "label_group"]).to_pylist()], _ASKED_TYPE)], names=["block", "label_group", "asked"])

    # Anchors that look for their own label are kept apart by label, as they meet other shards.
    apart = F.col("label_group") if same else F.lit(0).cast("long")
    blocks = anchors.select(block.alias("block"), apart.alias("label_group"), "vec_id", "label", "embedding", "windows")
    blocks = blocks.groupBy("block", "label_group").applyInArrow(pack, f"block long, label_group long, asked {_ASKED}").withColumn("run", F.explode(where))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, []

        def answer() -> pa.RecordBatch:
            parts = [(a["vec_id"], w, i, s) for a, _, _, scores, found in state for w in range(len(scores))
                     for i, s in zip(found[w].tolist(), scores[w].tolist()) if s > -np.inf]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in parts], t) for i, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.float64()))],
                                              names=["anchor_id", "window", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                here = tuple(batch.column(c)[row].as_py() for c in ("run", "label_group", "block"))
                if here != at:
                    yield answer()
                    at, state = here, []
                    for a in batch.column("asked")[row].as_py():
                        windows = np.array(a["windows"], float)
                        state.append((a, np.array(a["embedding"]), windows, np.full((len(windows), k), -np.inf), np.full((len(windows), k), np.iinfo(np.int64).max)))
                ids, labels = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("ids", "labels"))
                index = Index(ids, labels, np.frombuffer(batch.column("vectors")[row].as_py()).reshape(len(ids), -1), books)
                for a, query, windows, scores, found in state:
                    index.improve(query, a["vec_id"], a["label"], same, windows, scores, found)
        yield answer()

    met = blocks.join(shards, "run").sortWithinPartitions("run", "label_group", "block", "shard")
    return met.mapInArrow(run, _FOUND)


_ASKED = "array<struct<vec_id:long,label:long,embedding:array<double>,windows:array<array<double>>>>"
_ASKED_TYPE = pa.list_(pa.struct([("vec_id", pa.int64()), ("label", pa.int64()), ("embedding", pa.list_(pa.float64())), ("windows", pa.list_(pa.list_(pa.float64())))]))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each anchor's window, as ``best``: (score, id) from the highest."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id")))
    return found.groupBy("anchor_id", "window").agg(F.slice(ordered, 1, k).alias("best"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label) for which ``is_anchor`` holds and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels whose score is from ``lowest`` to ``highest`` percent of the positive's.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``; a score is an inner product.
    """
    labelled = vectors.where("label is not null").select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
    rows = finite(labelled, "label").withColumn("label_group", F.pmod(F.xxhash64("label"), F.lit(LABELS)))
    sample = draw(rows, SAMPLE, rows.count()).select("embedding").toPandas()["embedding"]
    width = int(sample.map(len).mode().iloc[0]) if len(sample) else 2
    fitted = np.stack([v for v in sample if len(v) == width]) if len(sample) else np.zeros((1, 2))
    books = [fit_codes(half) for half in np.array_split(fitted, [(width + 1) // 2], axis=1)]
    rows = rows.where(F.size("embedding") == width)
    shards, runs = _shards(rows)

    smallest = F.min(F.struct("embedding", "label", "label_group")).alias("row")
    anchors = materialised(rows.where(is_anchor).groupBy("vec_id").agg(smallest).select("vec_id", "row.*"))
    everything = F.array(F.array(F.lit(float("-inf")), F.lit(float("inf"))))
    if not runs:
        anchors, runs = anchors.limit(0), {0: 1}
    best = materialised(_ranked(_search(anchors.withColumn("windows", everything), shards, runs, books, True, positives), positives).drop("window"))
    near = F.transform("best", lambda b: F.array(-b.down * lowest, -b.down * highest))
    asking = anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("windows", near)
    found = _ranked(_search(asking, shards, runs, books, False, negatives), negatives)
    pairs = found.join(best.select("anchor_id", F.col("best").alias("positives")), "anchor_id").select(
        "anchor_id", F.element_at("positives", F.col("window") + 1).alias("p"), F.posexplode("best").alias("at", "n"))
    return pairs.select("anchor_id", F.col("p.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("negative_id"),
                        (-F.col("p.down")).alias("positive_score"), (-F.col("n.down")).alias("negative_score"))
