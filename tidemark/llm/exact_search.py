"""Exact search for the largest inner products with ball trees.

Candidates are dealt to shards of bounded size, each with a ball tree of its own. Blocks of queries
walk a tree by the highest possible inner product of its balls, and skip a ball that cannot reach
the k-th score that a query has so far; that score goes along from shard to shard. Work grows with
queries times vectors, what is written to disk only with the vectors.

Defined results: vectors that are null, empty or hold null or non-finite components take no part;
vectors of different length never meet; a query never finds its own id; equal scores go to the
smaller id. Equal rows with the same id are one row; an id that comes with several vectors asks once, with the smallest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read
from tidemark.llm.vectors import asked_once, best, block, finite, pack, unpack

#: Vectors in a shard, in a leaf of its tree and in a block of queries.
SHARD, LEAF, QUERIES = 4096, 128, 2048
#: Blocks of queries that one task goes through, and most tasks that share the shards for them.
RUN, TASKS = 8, 128


def build_tree(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """Reorders vectors so that each ball is a slice. Balls: (start, end, left child or -1, right child), center, radius."""
    order, balls, centers, radii = np.arange(len(ids)), [], [], []

    def split(start: int, end: int) -> int:
        part = x[order[start:end]]
        center = part.mean(axis=0)
        away = np.sqrt(((part - center) ** 2).sum(axis=1))
        at = len(balls)
        balls.append([start, end, -1, -1])
        centers.append(center)
        radii.append(away.max())
        if end - start > LEAF and away.max() > 0:
            far = part[away.argmax()]
            along = part @ (part[((part - far) ** 2).sum(axis=1).argmax()] - far)
            order[start:end] = order[start:end][np.argsort(along, kind="stable")]
            middle = (start + end) // 2
            balls[at][2:] = split(start, middle), split(middle, end)
        return at

    split(0, len(ids))
    return ids[order], x[order], np.array(balls, np.int64), np.array(centers), np.array(radii)


def search(queries: np.ndarray, own: np.ndarray, tree: tuple[np.ndarray, ...], scores: np.ndarray, found: np.ndarray) -> None:
    """Improves the best ``scores`` and ``found`` ids of all queries (a row each, best first) by one tree."""
    ids, x, balls, centers, radii = tree
    length = np.sqrt((queries**2).sum(axis=1))
    k = scores.shape[1]

    def bound(ball: int, rows: np.ndarray) -> np.ndarray:
        reach = queries[rows] @ centers[ball] + length[rows] * radii[ball]
        return reach + 1e-9 * (np.abs(reach) + length[rows] * radii[ball]) + 1e-9

    everyone = np.arange(len(queries))
    heap = [(0.0, 0, everyone, bound(0, everyone))]
    while heap:
        _, ball, rows, most = heapq.heappop(heap)
        alive = most >= scores[rows, -1]
        rows, most = rows[alive], most[alive]
        if not len(rows):
            continue
        start, end, *children = balls[ball]
        if children[0] >= 0:
            for child in children:
                reach = bound(child, rows)
                heapq.heappush(heap, (-float(reach.max()), int(child), rows, reach))
            continue
        new = queries[rows] @ x[start:end].T
        new[own[rows, None] == ids[None, start:end]] = -np.inf
        better = new.max(axis=1) >= scores[rows, -1]
        rows, new = rows[better], new[better]
        all_scores = np.hstack([scores[rows], new])
        all_ids = np.hstack([found[rows], np.broadcast_to(ids[start:end], new.shape)])
        top = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
        scores[rows], found[rows] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row for which ``is_query`` holds, the ``k`` largest inner products with other rows."""
    rows = finite(vectors).withColumn("length", F.size("embedding").cast("long"))
    n, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    tree = "ids binary, vectors binary, balls binary, centers binary, radii binary"
    trees = pack(rows.withColumn("shard", block(SHARD, n)), ["length", "shard"], build_tree, tree)
    queries = asked_once(rows.where(is_query)).withColumn("length", F.size("embedding").cast("long"))
    asked = pack(queries.withColumn("block", block(QUERIES, n_queries)), ["length", "block"]).toDF("length", "block", "query_ids", "queries")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_so_far = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                own, queries = unpack(row["query_ids"].as_buffer(), row["queries"].as_buffer())
                ids, x = unpack(row["ids"].as_buffer(), row["vectors"].as_buffer())
                balls, radii = np.frombuffer(row["balls"].as_buffer(), np.int64).reshape(-1, 4), np.frombuffer(row["radii"].as_buffer())
                centers = np.frombuffer(row["centers"].as_buffer()).reshape(len(balls), -1)
                key = row["length"].as_py(), row["block"].as_py()
                if key not in best_so_far:
                    best_so_far[key] = own.copy(), np.full((len(own), k), -np.inf), np.full((len(own), k), np.iinfo(np.int64).max)
                search(queries, own, (ids, x, balls, centers, radii), *best_so_far[key][1:])
        for own, scores, found in best_so_far.values():
            real = np.isfinite(scores)
            yield pa.RecordBatch.from_arrays([pa.array(np.broadcast_to(own[:, None], found.shape)[real]), pa.array(found[real]), pa.array(scores[real])],
                                             names=["query_id", "vec_id", "score"])

    # Trees stream past a few blocks of queries that a task holds, so pairs of the two are never sorted or written.
    trees = trees.repartition(max(1, min(TASKS, -(-n // SHARD))), "shard")
    asked = asked.repartition(max(1, -(-n_queries // (QUERIES * RUN))), "block")
    met = trees.hint("shuffle_replicate_nl").join(asked, "length")
    return best(met.mapInArrow(run, "query_id long, vec_id long, score double"), k)


def top_products_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the 5 largest inner products with others, in whole steps of 1/256 of each component."""
    vectors = finite(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    steps = vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 256).cast("double")))
    return top_inner_products(steps, F.col("vec_id") % 50 == 0, 5).withColumn("score", F.col("score").cast("long"))
