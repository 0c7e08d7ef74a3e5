"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample (``sample`` vectors in a fixed random order); every
vector is then put in its leaf. A query visits leaves best bin first, from a priority queue
over the tree's nodes. The number of leaves is widened until queries of the sample find the
wanted share of their true neighbours in it. Found vectors are scored exactly.

Defined results: vectors that are null, empty, zero or hold null or non-finite components take no part,
nor do those of another length than most of the sample; a query never finds its own id; equal scores go to the
smaller id; equal vectors beyond those that could be named are left out before the search. Equal rows with the same id are one row;
an id that comes with several vectors asks once, with the smallest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read
from tidemark.llm.vectors import asked_once, best, block, draw, finite, pack, unpack

#: Children of a node, sampled vectors in a leaf, and vectors among which a block of queries and a run of leaves are found.
BRANCHES, LEAF, BLOCK, RUN = 8, 150, 4096, 32_768


@dataclass
class Tree:
    """Children's numbers and centers per inner node; a node without children is a leaf.

    ``edges`` hold the share of the sample in all leaves before each node, and 1 at the end.
    """

    children: dict[int, tuple[np.ndarray, np.ndarray]]
    visits: int = 1
    edges: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def leaves(self, query: np.ndarray) -> list[int]:
        """The leaves to visit, by the inner product with the nearest center first."""
        heap, out = [(0.0, 0)], []
        while heap and len(out) < self.visits:
            _, node = heapq.heappop(heap)
            if node not in self.children:
                out.append(node)
                continue
            numbers, centers = self.children[node]
            for number, score in zip(numbers.tolist(), (centers @ query).tolist()):
                heapq.heappush(heap, (-score, number))
        return out

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """Each vector's own leaf."""
        at = np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node not in self.children or not len(rows):
                at[rows] = node
                continue
            numbers, centers = self.children[node]
            near = _nearest(x[rows], centers)
            todo += [(int(c), rows[near == i]) for i, c in enumerate(numbers)]
        return at

    def run(self, leaf: np.ndarray, part: np.ndarray, runs: int) -> np.ndarray:
        """Deals leaves to runs of about equal size; a large leaf spans several, by ``part`` from 0 to 1."""
        start, end = self.edges[leaf], self.edges[leaf + 1]
        return np.minimum(np.minimum(start + part * (end - start), end) * runs, runs - 1).astype(np.int64)

    def runs_to_visit(self, query: np.ndarray, runs: int) -> list[int]:
        leaves = np.array(self.leaves(query))
        spans = zip(self.run(leaves, 0.0, runs).tolist(), self.run(leaves, 1.0, runs).tolist())
        return sorted({r for first, last in spans for r in range(first, last + 1)})

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """Whether each query visits each node."""
        out = np.zeros((len(queries), len(self.edges) - 1), bool)
        for row, query in zip(out, queries):
            row[self.leaves(query)] = True
        return out


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (x @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)


def fit(x: np.ndarray, k: int, recall: float, seed: int = 0) -> Tree:
    """Splits the sample by k-means until leaves are small, then widens the visits until ``recall`` is reached on it."""
    rng, tree, todo, count = np.random.default_rng(seed), Tree({}), [(0, np.arange(len(x)))], 1
    while todo:
        node, rows = todo.pop()
        distinct = np.unique(x[rows], axis=0) if len(rows) > LEAF else x[:0]
        if len(distinct) <= BRANCHES:
            continue
        centers = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(12):
            near = _nearest(x[rows], centers)
            centers = np.array([x[rows[near == i]].mean(axis=0) if (near == i).any() else centers[i] for i in range(BRANCHES)])
        near = _nearest(x[rows], centers)
        tree.children[node] = np.arange(count, count + BRANCHES), centers
        todo += [(count + i, rows[near == i]) for i in range(BRANCHES)]
        count += BRANCHES
    own = tree.leaf(x)
    tree.edges = np.r_[0.0, np.cumsum(np.bincount(own, minlength=count)) / len(x)]
    tested = np.arange(min(300, len(x)))
    scores = x[tested] @ x.T
    scores[tested, tested] = -np.inf
    wanted = own[np.argsort(-scores, axis=1)[:, : max(1, min(k, len(x) - 1))]]
    tree.visits = count
    ranks = [{leaf: i for i, leaf in enumerate(tree.leaves(x[t]))} for t in tested]
    needed = np.sort([r[leaf] for r, row in zip(ranks, wanted) for leaf in row])
    tree.visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1
    return tree


def nearest(vectors: DataFrame, is_query: Column, k: int, recall: float = 0.94, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row for which ``is_query`` holds, the ``k`` nearest found."""
    rows = finite(vectors).where(F.exists("embedding", lambda x: x != 0))
    drawn = draw(rows, sample, rows.count()).select("embedding").toPandas()["embedding"]
    length = int(drawn.map(len).mode().iloc[0]) if len(drawn) else 0
    rows = rows.where(F.size("embedding") == length)
    tree = fit(np.stack([v for v in drawn if len(v) == length]), k, recall) if length else Tree({})

    n = rows.count()
    runs = max(1, -(-n // RUN))

    def place(x: pd.Series, part: pd.Series) -> pd.DataFrame:
        leaf = tree.leaf(np.stack(x))
        return pd.DataFrame({"leaf": leaf, "run": tree.run(leaf, part.to_numpy(), runs)})

    placed = F.pandas_udf(place, "leaf long, run long")("embedding", F.pmod(F.xxhash64(F.lit("part"), "vec_id"), F.lit(1 << 20)) / (1 << 20))
    to_visit = F.pandas_udf(lambda v: v.map(lambda q: tree.runs_to_visit(q, runs)), T.ArrayType(T.LongType()))
    # Of equal vectors, the k + 1 smallest ids hold all that any query can name.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    ranks = {"_copy": F.dense_rank().over(copies), "_rank": F.rank().over(copies), "_row": F.row_number().over(copies)}
    kept = rows.withColumns(ranks).where((F.col("_copy") <= k + 1) & (F.col("_rank") == F.col("_row"))).withColumn("_at", placed)
    leaves = pack(kept.select("vec_id", "embedding", "_at.run", "_at.leaf"), ["run", "leaf"])
    asked = pack(asked_once(rows.where(is_query)).withColumn("part", block(BLOCK, n)).withColumn("run", F.explode(to_visit("embedding"))), ["run", "part"],
                 lambda ids, x: (ids, x, tree.visited(x)), "query_ids binary, queries binary, visited binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found = None, _Found(k)
        for batch in batches:
            for row in batch.to_pylist():
                if (row["run"], row["part"]) != at:
                    yield found.rows()
                    at, found = (row["run"], row["part"]), _Found(k)
                    own, queries = unpack(row["query_ids"], row["queries"])
                    visited = np.frombuffer(row["visited"], bool).reshape(len(own), -1)
                here = visited[:, row["leaf"]]
                if here.any():
                    found.add(own[here], queries[here], *unpack(row["ids"], row["vectors"]))
        yield found.rows()

    # A merge join keeps the rows of one block of queries together, so that its best are merged before they leave the task.
    met = asked.hint("merge").join(leaves, "run")
    return best(met.mapInArrow(run, "query_id long, vec_id long, score double"), k)


class _Found:
    """The best of what a block of queries has met so far; a query's k-th score spares it worse vectors."""

    def __init__(self, k: int):
        self.k, self.new, self.size = k, [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0
        self.full, self.least = np.empty(0, np.int64), np.empty(0)

    def add(self, own: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        rough = queries @ x.T
        last = max(0, len(ids) - self.k - 1)
        least = np.partition(rough, last, axis=1)[:, last]
        if len(self.full):
            place = np.minimum(np.searchsorted(self.full, own), len(self.full) - 1)
            least = np.maximum(least, np.where(self.full[place] == own, self.least[place], -np.inf))
        q, v = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
        other = own[q] != ids[v]
        q, v = q[other], v[other]
        # Summed alike for every pair, so that equal vectors score equally.
        self.new.append((own[q], ids[v], (queries[q] * x[v]).sum(axis=1)))
        self.size += len(q)
        if self.size > 200_000:
            self._settle()

    def _settle(self) -> None:
        q, v, score = map(np.concatenate, zip(*self.new))
        order = np.lexsort((v, -score, q))
        q, v, score = q[order], v[order], score[order]
        starts = np.flatnonzero(np.r_[True, q[1:] != q[:-1]]) if len(q) else np.empty(0, np.int64)
        rank = np.arange(len(q)) - np.repeat(starts, np.diff(np.r_[starts, len(q)]))
        last = rank == self.k - 1
        self.full, self.least = q[last], score[last]
        self.new, self.size = [(q[rank < self.k], v[rank < self.k], score[rank < self.k])], 0

    def rows(self) -> pa.RecordBatch:
        self._settle()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in self.new[0]], names=["query_id", "vec_id", "score"])


def neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector its 20 nearest others by inner product."""
    return nearest(read(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0, 20)
