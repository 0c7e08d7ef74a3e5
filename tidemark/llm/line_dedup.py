"""Removes lines that many documents share.

Line hashes are range-partitioned by hash and document and sorted within each
partition, so one pass over a partition meets the documents of a line one after
the other. A line that very many documents share spans several partitions; each
of them reports its share, and the few shares are added up. The result is a
compressed bitmap of the lines to keep per document, not text.

Defined results: a null or empty text is one empty line; lines shorter than
``min_chars`` after trimming are never dropped; rows that repeat a document
(same id) count as one document; rows with a null id count as one document
together; other columns pass through untouched.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import LOWER, SPACES, UPPER, materialised, read, whole_text

_ROW = ["h1", "h2", "doc", "version", "line"]
#: ``docs`` of a mark: a line to drop, a line whose count is not complete, or else a partition's count of documents.
_DROP, _OPEN = -1, 0


def _doc_key() -> list:
    """A document is its id; the hash of its text tells apart rows that repeat an id with other text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
            F.xxhash64(whole_text(F.col("text"))).alias("version")]


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(*_doc_key(), F.posexplode(F.split(whole_text(F.col("text")), "\n", -1)).alias("line", "content"))
    key = F.translate(F.btrim("content", F.lit(SPACES)), UPPER, LOWER)
    return (lines.select("doc", "version", "line", key.alias("key")).where(F.length("key") >= min_chars)
                 .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "version", "line"))


def _mark_lines(min_docs: int, keep_first: bool):
    """Streams a partition's sorted lines and yields marks.

    What is known of a line's documents before the partition ends or begins is not all: its first
    hash may have begun in the partition before, its last may go on in the next.
    """

    def marks(rows: np.ndarray, docs: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows), pa.array(np.full(rows.shape[1], docs))],
                                          names=[*_ROW, "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, first, docs, last_doc, held = None, None, None, 0, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.vstack([batch.column(c).to_numpy().astype(np.int64) for c in _ROW])
            if state is None:
                state, current, first = _OPEN, rows[:2, 0], rows[:, :1]
            if held is not None:
                rows, held = np.hstack([held, rows]), None
            else:
                same = (rows[0] == current[0]) & (rows[1] == current[1])
                n = len(same) if same.all() else int(same.argmin())
                if n:
                    ids = rows[2, :n]
                    docs += int((ids[1:] != ids[:-1]).sum()) + int(ids[0] != last_doc)
                    last_doc = ids[-1]
                    yield marks(rows[:, :n], state)
                if n == rows.shape[1]:
                    continue
                if state == _OPEN:
                    yield marks(first, docs)
                rows = rows[:, n:]
            new_hash = np.r_[True, (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])]
            new_doc = new_hash | np.r_[True, rows[2, 1:] != rows[2, :-1]]
            starts = np.flatnonzero(new_hash)
            counts = np.add.reduceat(new_doc.astype(np.int64), starts)
            hit = np.repeat(counts >= min_docs, np.diff(np.r_[starts, len(new_hash)]))
            if keep_first:
                hit &= ~new_hash
            if hit.any():
                yield marks(rows[:, hit], _DROP)
            last = starts[-1]
            current, first, docs, last_doc = rows[:2, -1], rows[:, last:last + 1], int(counts[-1]), rows[2, -1]
            state = _DROP
            if docs < min_docs:
                held = rows[:, last:]
        if held is not None:
            yield marks(held, _OPEN)
        if state is not None:
            yield marks(first, docs)

    return run


@F.pandas_udf(T.BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(lines: np.ndarray) -> bytes:
        keep = np.ones(int(lines.max()) // 8 * 8 + 8, bool)  # whole bytes, so nothing past the end reads as dropped
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(T.StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(t: str | None, bits: bytes | None) -> str | None:
        if bits is None:
            return None
        flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))
        lines = t.split("\n")
        return "\n".join([x for i, x in enumerate(lines) if i >= len(flags) or flags[i]])

    return pd.Series([cut(t, b) for t, b in zip(text, keep)], dtype=object)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Per document that loses lines: ``doc``, ``version``, ``n_dropped`` and ``keep``.

    ``keep`` is a zlib-compressed bitmap, first line first; lines after its end stay. A line goes
    when its trimmed, lower-cased text is found in ``min_docs`` documents or more: everywhere, or
    with ``keep_first`` everywhere but in its first place by document id.
    """
    lines = (_line_hashes(docs, min_chars).repartitionByRange("h1", "h2", "doc").sortWithinPartitions(*_ROW))
    found = materialised(lines.mapInArrow(_mark_lines(min_docs, keep_first),
                                          "h1 long, h2 long, doc long, version long, line long, docs long"))
    place = F.struct("doc", "version", "line")
    # At most two rows per partition, so they fit every executor.
    shares = (found.where(F.col("docs") > 0).groupBy("h1", "h2")
                   .agg(F.sum("docs").alias("_all"), F.min(place).alias("_first")).where(F.col("_all") >= min_docs))
    spread = found.where(F.col("docs") == _OPEN).join(F.broadcast(shares), ["h1", "h2"])
    if keep_first:
        spread = spread.where(place != F.col("_first"))
    drops = found.where(F.col("docs") == _DROP).select("doc", "version", "line").unionAll(spread.select("doc", "version", "line"))
    # A document given twice has each of its lines twice.
    return (drops.groupBy("doc", "version").agg(F.collect_set("line").alias("_lines"))
                 .select("doc", "version", F.size("_lines").cast("long").alias("n_dropped"), _bitmap("_lines").alias("keep")))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """``docs`` with the lines that stay as ``text``, and ``_n_lines`` (before) and ``_n_dropped``."""
    doc, version = _doc_key()
    marked = keep_bitmaps(docs, min_docs, min_chars, keep_first).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("n_dropped").alias("_n_dropped"), F.col("keep").alias("_keep"))
    joined = (docs.withColumns({"_d": doc, "_v": version})
                  .join(marked.hint("shuffle_hash"), (F.col("_d") == F.col("_doc")) & (F.col("_v") == F.col("_version")), "left"))
    text = whole_text(F.col("text"))
    cut = _kept_text(F.when(F.col("_keep").isNotNull(), F.col("text")), "_keep")
    n_lines = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
    return joined.select(*[F.coalesce(cut, F.col("text")).alias(c) if c == "text" else F.col(c) for c in docs.columns],
                         n_lines.alias("_n_lines"), F.coalesce("_n_dropped", F.lit(0)).alias("_n_dropped"))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them 10 or more documents share, and the digest of the text without those."""
    kept = drop_shared_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
                       F.sha2(whole_text(F.col("text")), 256).alias("kept_sha256"))
