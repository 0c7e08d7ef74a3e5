"""Vectors packed into bounded blocks, so that numpy compares whole blocks at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PACKED = "ids binary, vectors binary"


def finite(vectors: DataFrame, *others: str) -> DataFrame:
    """(vec_id, embedding as doubles, ``others``) of rows whose id and components are all there and finite."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(sound)
                   .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *others))


def draw(rows: DataFrame, size: int, count: int) -> DataFrame:
    """``size`` of ``count`` rows in a fixed random order. A limit on the hash leaves out most others before any are sorted."""
    place = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 40))
    return rows.where(place < int(min(1, 1.2 * (size + 50) / max(count, 1)) * (1 << 40))).orderBy(place, "vec_id").limit(size)


def asked_once(rows: DataFrame) -> DataFrame:
    """One row for each id: the smallest of its vectors."""
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def pack(rows: DataFrame, keys: list[str], finish=None, schema: str = PACKED) -> DataFrame:
    """One row per group of ``keys`` (long): its ids and vectors as bytes, or what ``finish`` makes of the two arrays.

    Equal rows with the same id are one. Callers choose keys whose groups are small.
    """

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        x = table.column("embedding").combine_chunks().values.to_numpy().reshape(len(ids), -1)
        if len(np.unique(ids)) < len(ids):
            once = list({(i, v.tobytes()): n for n, (i, v) in enumerate(zip(ids.tolist(), x))}.values())
            ids, x = ids[once], x[once]
        order = np.argsort(ids, kind="stable")
        parts = finish(ids[order], x[order]) if finish else (ids[order], x[order])
        return pa.table([*(pa.array([table.column(k)[0].as_py()], pa.int64()) for k in keys), *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                        names=[*keys, *(c.split()[0] for c in schema.split(", "))])

    return rows.select(*keys, "vec_id", "embedding").groupBy(*keys).applyInArrow(run, ", ".join(f"{k} long" for k in keys) + ", " + schema)


def unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, np.float64).reshape(len(numbers), -1)


def block(size: int, rows: int) -> Column:
    """A block number that deals ``rows`` rows to blocks of about ``size``."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-rows // size))))


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
