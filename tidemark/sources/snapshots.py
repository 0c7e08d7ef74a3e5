"""Snapshot sources: rule maps reloaded on a period and hashes of a key-value store.

A job that reloads a small rule map every minute and shares it with every
enrichment task sees, between two reloads, the map as it was at the last
reload. Instead of materialising one full map per reload, the snapshots are
kept as intervals: each map entry carries ``loaded_at`` (the first reload
that saw it) and ``replaced_at`` (the first reload that no longer did, null
while current). A fact at time ``t`` uses the entries with
``loaded_at <= t < replaced_at``, which is a range condition for an as-of
join (``tidemark.operators.enrich``).

A key-value store is modelled as a table of ``(key, field, value)`` rows, so
a hash is read with one filter and stays distributed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def reload_tick(ts: Column, period_s: int) -> Column:
    """The first reload instant at or after ``ts``, reloads falling on multiples of ``period_s``."""
    period_us = F.lit(period_s * 1_000_000)
    return F.timestamp_micros(F.ceil(F.unix_micros(ts) / period_us).cast("long") * period_us)


def store_entries(versions: DataFrame, period_s: int = 60) -> DataFrame:
    """Visible intervals of every rule version when the store is re-read every ``period_s``.

    ``versions``: ``rule_key, service_type, priority, valid_from``; a null
    ``service_type`` withdraws the key. Versions of a key that land between
    the same two reloads collapse to the last one; withdrawn keys show no
    entry until a later version restores them.
    """
    ticked = versions.withColumn("loaded_at", reload_tick(F.col("valid_from"), period_s))
    last = ticked.groupBy("rule_key", "loaded_at").agg(
        F.max(F.struct("valid_from", "service_type", "priority")).alias("_v"))
    w = Window.partitionBy("rule_key").orderBy("loaded_at")
    ranged = last.withColumn("replaced_at", F.lead("loaded_at").over(w))
    return (ranged.where(F.col("_v.service_type").isNotNull())
                  .select("loaded_at", "replaced_at", F.lit("store").alias("source"), "rule_key",
                          F.col("_v.service_type").alias("service_type"), F.col("_v.priority").alias("priority")))


def empty_intervals(entries: DataFrame, start: Column | None = None) -> DataFrame:
    """Reload intervals in which the store held no entry: ``loaded_at, replaced_at``.

    Every entry adds one at ``loaded_at`` and removes one at ``replaced_at``;
    the store is empty where the running total is zero. The change points
    number at most twice the versions, so this runs over a small table.
    """
    changes = entries.select(F.col("loaded_at").alias("at"), F.lit(1).alias("d")).unionByName(
        entries.where(F.col("replaced_at").isNotNull()).select(F.col("replaced_at").alias("at"), F.lit(-1).alias("d")))
    net = changes.groupBy("at").agg(F.sum("d").alias("d"))
    if start is not None:
        net = net.unionByName(net.sparkSession.range(1).select(start.alias("at"), F.lit(0).cast("long").alias("d"))) \
                 .groupBy("at").agg(F.sum("d").alias("d"))
    w = Window.orderBy("at")
    live = net.withColumn("live", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
              .withColumn("next_at", F.lead("at").over(w))
    gaps = live.where(F.col("live") == 0).select(F.col("at").alias("loaded_at"), F.col("next_at").alias("replaced_at"))
    if start is not None:
        gaps = gaps.where(F.col("loaded_at") >= start)
    return gaps


def read_rules_file(spark: SparkSession, path: str) -> dict[str, str]:
    """A rules file holding one JSON object, as a ``rule_key -> service_type`` dict.

    Any path that Spark reads will do. Values that are not strings are kept as their JSON text.
    """
    text = spark.read.text(path, wholetext=True).first()[0]
    obj = json.loads(text)
    if not isinstance(obj, dict):
        raise ValueError(f"rules file {path} does not hold a JSON object")
    return {str(k): v if isinstance(v, str) else json.dumps(v) for k, v in obj.items()}


def rule_map_snapshots(versions: DataFrame, period_s: int = 60, start: Column | None = None,
                       fallback: dict[str, str] | None = None, first_load_from_file: bool = False) -> DataFrame:
    """The rule map every reload shares, as entry intervals.

    Columns: ``loaded_at, replaced_at, source, rule_key, service_type,
    priority``. ``source`` is ``store`` for entries read from the store,
    ``fallback`` for entries of the rules file used while the store is
    empty, and ``empty`` for an interval with no map at all (no fallback
    given). With ``first_load_from_file`` the reload at ``start`` uses the
    file whatever the store holds, up to the next reload.
    """
    entries = store_entries(versions, period_s)
    gaps = empty_intervals(entries, start)
    if first_load_from_file and start is not None and fallback is not None:
        first = versions.sparkSession.range(1).select(
            start.alias("loaded_at"), (start + F.make_interval(secs=F.lit(period_s))).alias("replaced_at"))
        gaps = gaps.where(F.col("loaded_at") != start).unionByName(first)
        entries = entries.withColumn("loaded_at", F.when(F.col("loaded_at") == start,
                                                         start + F.make_interval(secs=F.lit(period_s)))
                                     .otherwise(F.col("loaded_at"))) \
                         .where(F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("loaded_at")))
    if fallback:
        pairs = F.from_json(F.lit(json.dumps(fallback)), "map<string,string>")
        filled = gaps.select("loaded_at", "replaced_at", F.lit("fallback").alias("source"),
                             F.explode(pairs).alias("rule_key", "service_type"),
                             F.lit(None).cast("int").alias("priority"))
    else:
        filled = gaps.select("loaded_at", "replaced_at", F.lit("empty").alias("source"),
                             F.lit(None).cast("string").alias("rule_key"),
                             F.lit(None).cast("string").alias("service_type"),
                             F.lit(None).cast("int").alias("priority"))
    return entries.unionByName(filled)


def hash_store(versions: DataFrame, key: str) -> DataFrame:
    """The store a rule table is published to: hash ``key`` maps each live rule to its service type."""
    latest = versions.groupBy("rule_key").agg(F.max(F.struct("valid_from", "service_type")).alias("_l"))
    return latest.where(F.col("_l.service_type").isNotNull()).select(
        F.lit(key).alias("key"), F.col("rule_key").alias("field"), F.col("_l.service_type").alias("value"))


def read_hash(store: DataFrame, key: str) -> DataFrame:
    """Every ``field, value`` of hash ``key``; an empty or missing hash gives no rows."""
    return store.where(F.col("key") == key).select("field", "value")
