"""Exact similarity join of documents on sets of word shingles.

Two sets with Jaccard similarity of at least the threshold differ in few members. All hashes
are dealt to segments, more of them than such sets can have differences, so some segment
must be equal in both (pigeonhole). In a few segments per size band the keys of all sets
with one member left out are indexed too; such a segment may differ by one, so it counts
twice, and this pays for not searching by segments that hold next to nothing and
would match by chance. The plan of a band weighs the two costs. Candidates are then
verified on the whole texts.

Documents with equal sets are one node. Within a bucket of equal segments all are first compared
with one of them; only where that leaves several components are more pairs compared, until
every pair is either compared or known to be connected. So large groups of copies
cost about one comparison a member, and no link between different texts is lost.

Defined results: documents without words link with nothing; a null id is no partner and gets a
null component unless equal documents have ids; rows that repeat an id are one document
whose texts all count; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bitmap_has, bitmap_of, materialised, read
from tidemark.llm.components import connected_components
from tidemark.llm.shingles import mix, shingle_sets

_U = np.uint64
#: Texts that are hashed together, texts compared with one copy of a hub, and nodes in one row of a bucket.
_TEXTS, _SHARE, _ROW_NODES = 100, 500, 1000
#: Up to this size all open pairs of a bucket are compared at once.
_SMALL_BUCKET = 128
#: Bits in a set's sketch, each the parity of the number of members dealt to it.
_PARITIES = 512
_PARITY_TYPE = "struct<" + ",".join(f"p{i}:long" for i in range(_PARITIES // 64)) + ">"
_BAND_STEP = 1.6


class SegmentPlan:
    """How sets of a band's sizes are cut into segments, for a threshold of ``percent`` / 100."""

    def __init__(self, percent: int, low: int, high: int):
        self.percent, self.high = percent, high
        need = self.differences(2 * high) + 1
        best = None
        for m in range(max(1, need // 2), 2 * need + 8):
            mean = high / m
            thin = m * exp(-mean) * (1 + mean)  # segments of one member or none
            double = max(0, need + ceil(thin + 2 * sqrt(thin)) - m)
            cost = m + double * (mean + 1)
            if double <= m and (best is None or cost < best[0]):
                best = cost, m, double
        _, self.segments, self.double = best
        self.salt = mix(np.arange(1, self.segments + 1, dtype=_U) * _U(1_000_003) + _U(low) * _U(0x9E3779B97F4A7C15))
        self.worth = np.ones(self.segments, np.int64)
        self.worth[: self.double] = 2

    def differences(self, both_sizes: int) -> int:
        """Most members in which two similar sets of together that size differ."""
        return both_sizes * (100 - self.percent) // (100 + self.percent)

    def keys(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys to search by, and further keys that others may find. ``members``: sorted hashes."""
        m, n = self.segments, len(members)
        segment = ((members >> _U(32)) * _U(m) >> _U(32)).astype(np.int64)
        count = np.bincount(segment, minlength=m)
        ends = np.cumsum(count)
        value = mix(members + _U(0x632BE59BD9B4E019))
        upto = np.concatenate([np.zeros(1, _U), np.cumsum(value)])
        total = upto[ends] - upto[ends - count]
        partner = min(self.high, n * 100 // self.percent)
        spare = m + self.double - (self.differences(n + partner) + 1)
        order = np.argsort(count - (self.worth - 1), kind="stable")
        searched = np.ones(m, bool)
        searched[order[np.cumsum(self.worth[order]) <= spare]] = False
        keys = mix(total + self.salt)
        if self.double:
            k = int(ends[self.double - 1])
            less = mix(total[segment[:k]] - value[:k] + self.salt[segment[:k]])
            keys, searched = np.concatenate([keys, less]), np.concatenate([searched, searched[segment[:k]]])
        return keys[searched], keys[~searched]


@lru_cache(maxsize=256)
def _band(percent: int, k: int) -> tuple[int, SegmentPlan]:
    """Lowest size of band ``k`` and its plan."""
    low = 1
    for _ in range(k):
        low = max(low + 1, int(low * _BAND_STEP))
    return low, SegmentPlan(percent, low, max(low + 1, int(low * _BAND_STEP)) - 1)


def _all_keys(members: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A set is found in its own band and searches there and, if partners may be that large, in the next."""
    k = 0
    while _band(percent, k + 1)[0] <= len(members):
        k += 1
    search, found = _band(percent, k)[1].keys(members)
    above, plan = _band(percent, k + 1)
    if len(members) * 100 >= above * percent:
        search = np.concatenate([search, plan.keys(members)[0]])
    return search, found


def _packed(search: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Both kinds of keys in 55 bits each, with a lowest bit that is set in those to be found only.

    Short rows matter, as the keys are most of what is shuffled. Keys that are equal by chance only cost a comparison.
    """
    return np.concatenate([search >> _U(9) << _U(1), found >> _U(9) << _U(1) | _U(1)]).view(np.int64)


def _node(members: np.ndarray) -> int:
    return int(np.sum(mix(members ^ _U(0xD6E8FEB86659FD93)), dtype=_U).astype(np.int64)) if len(members) else 0


def _parity(members: np.ndarray) -> np.ndarray:
    counts = np.bincount((members & _U(_PARITIES - 1)).astype(np.int64), minlength=_PARITIES)
    return np.packbits(counts % 2 == 1).view(np.int64)


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size and node; keys once per task for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        none = np.empty(0, _U)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                sets = shingle_sets(part.column("text").to_pylist(), words)
                nodes = [_node(s) for s in sets]
                keys = []
                for node, members in zip(nodes, sets):
                    a, b = (none, none) if node in seen or not len(members) else _all_keys(members, percent)
                    seen.add(node)
                    keys.append(_packed(a, b))
                parity = np.stack([_parity(s) for s in sets])
                bits = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(parity.T)], [f"p{i}" for i in range(parity.shape[1])])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), bits,
                     pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "node", "parity", "keys"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, n_shingles long, node long, parity {_PARITY_TYPE}, keys array<long>")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams (node, key) sorted by packed key and node, and yields the nodes that share a key someone searches by.

    ``bucket`` is the key where a bucket comes in several rows, each with its first node in front, or else 0.
    """
    key, hub, held, long = None, None, [], False
    for batch in batches:
        nodes, packed = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "key"))
        keys, rest = packed >> 1, packed & 1 == 1
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[keys[0] != key, keys[1:] != keys[:-1]])
        out: list[tuple[int, np.ndarray]] = []
        lead = starts[0] if starts.size else len(keys)
        if lead and hub is not None:
            held.extend(np.setdiff1d(nodes[:lead], [hub]).tolist())
        if starts.size or len(held) >= _ROW_NODES:
            long = long or not starts.size
            if held:
                out.append((key if long else 0, np.r_[hub, np.unique(held)]))
            held = []
        if starts.size:
            ends = np.r_[starts[1:], len(keys)]
            several = (ends - starts > 1) & ~rest[starts]
            several[-1] = False
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                others = np.setdiff1d(nodes[a:b], nodes[a:a + 1])
                name = keys[a] if len(others) > _ROW_NODES else 0
                out += [(name, np.r_[nodes[a], others[i:i + _ROW_NODES]]) for i in range(0, len(others), _ROW_NODES)]
            last = starts[-1]
            key, hub, long = keys[last], None if rest[last] else nodes[last], False
            if hub is not None:
                held = np.setdiff1d(nodes[last:], [hub]).tolist()
        if out:
            yield _bucket_rows(out)
    if held:
        yield _bucket_rows([(key if long else 0, np.r_[hub, np.unique(held)])])


def _bucket_rows(found: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(k) for k, _ in found], pa.int64()), pa.array([n for _, n in found], pa.list_(pa.int64()))],
                                      names=["bucket", "nodes"])


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(_id, text) of the documents in ``wanted`` (node, _id) and few others, picked out by a bitmap of ids where they are."""
    bitmap = bitmap_of(wanted.select(F.xxhash64("_id")), wanted.count())
    may_be_wanted = F.pandas_udf(lambda h: pd.Series(bitmap_has(bitmap, h.to_numpy().view(_U))), "boolean")
    ids = docs.select(F.col("doc_id").cast("long").alias("_id"), "text").where(F.col("_id").isNotNull())
    return ids.where(may_be_wanted(F.xxhash64("_id")))


def _verify(pairs: DataFrame, wanted: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole texts are similar. A hub with many partners is sent to several tasks.

    ``wanted`` (node, _id) names a document for each node, ``texts`` (_id, text) has their texts.
    """
    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / _SHARE).cast("int").alias("shares"))
    hubs = shares.select("a", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("a").alias("node"))
    others = pairs.join(shares, "a").select("a", F.pmod(F.xxhash64("b"), "shares").cast("int").alias("share"), F.col("b").alias("node"))
    # Written out, so that Spark knows how small it is and need not move all texts for a few pairs.
    sent = materialised(hubs.unionAll(others).join(wanted, "node"))
    dealt = (sent.join(texts, "_id").select("a", "share", "node", "text").repartition("a", "share")
                  .sortWithinPartitions("a", "share", F.col("node") != F.col("a")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, hub = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                found = []
                sets = shingle_sets(part.column("text").to_pylist(), words)
                for a, share, node, members in zip(*(part.column(c).to_pylist() for c in ("a", "share", "node")), sets):
                    if _node(members) != node:  # another text under the same id
                        continue
                    if node == a:
                        at, hub = (a, share), members
                    elif at == (a, share):
                        both = len(np.intersect1d(hub, members, assume_unique=True))
                        if 100 * both >= percent * (len(hub) + len(members) - both):
                            found.append((a, node))
                yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether two sets' sizes and parities allow them to be similar. Each differing parity takes a differing member."""
    a, b = F.col(f"{x}.size"), F.col(f"{y}.size")
    unlike = sum(F.bit_count(F.col(f"{x}.parity.p{i}").bitwiseXOR(F.col(f"{y}.parity.p{i}"))) for i in range(_PARITIES // 64))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (unlike * (100 + percent) <= (a + b) * (100 - percent))


def _open_pairs(members: DataFrame, traits: DataFrame, components: DataFrame, percent: int, turn: int, everything: bool) -> DataFrame:
    """Pairs of a bucket that are not known to be connected: all of them in small buckets or with ``everything``,
    or else those of one node, another in each turn. Only buckets of several components get their sets' traits."""
    placed = members.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("part"))
    turn_hash = F.struct(F.xxhash64(F.lit(turn), "node"), "node")
    split = (placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"),
                                          F.min_by("node", turn_hash).alias("hub")).where(F.col("low") != F.col("high")))
    small = F.lit(everything) | (F.col("n") <= _SMALL_BUCKET)
    mixed = materialised(placed.join(split.select("bucket", "hub", small.alias("small")), "bucket").join(traits, "node")
                               .select("bucket", "hub", "small", F.struct("node", "size", "parity", "part").alias("x")))
    wanted = (F.col("x.part") != F.col("y.part")) & _may_be_similar("x", "y", percent)
    left = mixed.where("small").select("bucket", F.col("x").alias("y"))
    pairs = left.join(mixed.select("bucket", "x"), "bucket").where((F.col("x.node") < F.col("y.node")) & wanted).select("x", "y")
    hubs = mixed.where(~F.col("small") & (F.col("x.node") == F.col("hub"))).select("bucket", F.col("x").alias("y"))
    pairs = pairs.unionAll(mixed.select("bucket", "x").join(hubs, "bucket").where(wanted).select("x", "y"))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, star_turns: int = 1) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links of similar documents reach."""
    sets = materialised(_sets(docs, words, percent))
    names = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    keys = sets.select("node", F.explode("keys").alias("key"))
    traits = materialised(sets.where(F.col("n_shingles") > 0).groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("parity").alias("parity")))
    buckets = materialised(keys.repartition(F.shiftright("key", 1)).sortWithinPartitions("key", "node")
                               .mapInArrow(_buckets, "bucket long, nodes array<long>").distinct())
    hub = F.element_at("nodes", 1)
    pairs = buckets.select(hub.alias("a"), F.explode("nodes").alias("b")).where(F.col("a") != F.col("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(traits.select(F.col("node").alias(side), F.struct("size", "parity").alias(f"{side}_set")), side)
    pairs = pairs.where(_may_be_similar("a_set", "b_set", percent))
    compared = materialised(pairs.select("a", "b"))
    bucket = F.when(F.col("bucket") == 0, F.xxhash64("nodes")).otherwise(F.col("bucket"))
    members = materialised(buckets.where((F.size("nodes") > 2) | (F.col("bucket") != 0))
                                  .select(bucket.alias("bucket"), F.explode("nodes").alias("node")).distinct())
    # Only these texts can be similar to others; they are picked out once for all comparisons.
    wanted = compared.select(F.explode(F.array("a", "b")).alias("node")).unionAll(members.select("node")).distinct()
    wanted = materialised(wanted.join(names, "node").withColumnRenamed("doc_id", "_id"))
    texts = materialised(_texts_of(docs, wanted))
    traits = materialised(traits.join(wanted, "node", "left_semi"))
    links = materialised(_verify(compared, wanted, texts, words, percent))
    large = not members.groupBy("bucket").count().where(F.col("count") > _SMALL_BUCKET).isEmpty()
    for turn in range(star_turns + 1 if large else 1):
        components = connected_components(links)
        done = compared.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        open_pairs = _open_pairs(members, traits, components, percent, turn, turn == star_turns or not large)
        more = materialised(open_pairs.join(done, ["a", "b"], "left_anti"))
        compared = compared.unionAll(more)
        links = links.unionAll(materialised(_verify(more, wanted, texts, words, percent)))
    components = connected_components(links)
    named = names.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = named.join(smallest, "component").select("node", "component_id")
    filled = sets.where(F.col("n_shingles") > 0).select("doc_id", "n_shingles", "node").join(answer, "node", "left")
    return filled.select("doc_id", "n_shingles", "component_id").unionAll(
        sets.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its number of 4-word shingles and its component at a similarity of 0.85."""
    return similar_documents(read(spark, folder, "documents").select("doc_id", "text"), words=4, percent=85)
