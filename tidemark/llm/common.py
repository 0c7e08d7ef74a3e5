"""Helpers shared by the training-data operators."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

#: The white space that separates words and surrounds lines: blank, tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
#: One word: a run without that white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a bitmap for each hash in it, and most bits.
_SPARSE, _MOST_BITS = 256, 1 << 27
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a compressed table in the shared folder that ``spark.checkpoint.dir`` names.

    Later steps read only the columns they use. A local session without that setting gets a scratch folder of its own.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    table = f"{folder.rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(table)
    return spark.read.schema(df.schema).parquet(table)


def whole_text(text: Column) -> Column:
    """The text; empty where it is null."""
    return F.coalesce(text, F.lit(""))


def bitmap_of(hashes: DataFrame, count: int) -> np.ndarray:
    """A bitmap of bounded size in which the bits of about ``count`` hashes, the only column of ``hashes``, are set.

    Spark puts it together in words of 64 bits. It never misses a hash; the fuller it is, the more others it lets pass.
    """
    bits = min(_MOST_BITS, 1 << max(10, (count * _SPARSE).bit_length()))
    token = F.col(hashes.columns[0])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), token.bitwiseAND(F.lit(63)).cast("int"))
    words = hashes.groupBy(F.shiftright(token.bitwiseAND(F.lit(bits - 1)), 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def bitmap_has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of unsigned ``hashes`` are set."""
    at = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
