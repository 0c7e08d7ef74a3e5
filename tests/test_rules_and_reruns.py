import datetime as dt
import os
import shutil

from pyspark.sql import functions as F
from table_folders import data_root

from tidemark import cli
from tidemark.operators.enrich import best_substring_rule
from tidemark.sources.ingest import parse_metric_lines


def test_best_rule_matches_keys_of_every_length(spark):
    t = dt.datetime(2025, 9, 1, 12)
    facts = spark.createDataFrame([(1, "abcabc", t), (2, "xbcx", t), (3, "zz", t), (4, None, t), (5, "", t)],
                                  "id long, text string, at timestamp")
    keys = ["b", "bc", "abcab", "cabcabcabc"] + [f"only{i}" for i in range(300)]
    rules = spark.createDataFrame([(k, i, t, None) for i, k in enumerate(reversed(keys))],
                                  "rule_key string, priority int, valid_from timestamp, valid_to timestamp")
    got = best_substring_rule(facts, rules, "id", "text", "rule_key", "at", [F.col("priority")], ["rule_key"])
    assert sorted(map(tuple, got.collect())) == [(1, "abcab"), (2, "bc")]
    every = rules.withColumn("rule_key", F.when(F.col("priority") == 0, "").otherwise(F.col("rule_key")))
    got = best_substring_rule(facts, every, "id", "text", "rule_key", "at", [F.col("priority")], ["rule_key"])
    assert sorted(map(tuple, got.collect())) == [(1, ""), (2, ""), (3, ""), (5, "")]


def test_metric_line_with_line_end_is_rejected(spark):
    line = "E1,2025-09-01 00:00:00,AB:1,AE:2,CE:3"
    rows = spark.createDataFrame([(line,), (line + "\n",), (line + "\r",)], "line string")
    assert [r.status for r in parse_metric_lines(rows).collect()] == ["ok", "rejected", "rejected"]


def test_batch_run_again_after_the_feed_grew(spark, scratch_dir):
    data_dir = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(data_dir, "user_behavior.parquet"))
    source = os.path.join(data_root(), "sf0.001", "user_behavior.parquet")
    shutil.copy(source, os.path.join(data_dir, "user_behavior.parquet", "a.parquet"))
    out = os.path.join(scratch_dir, "out")
    assert cli.run_batch(spark, "page_views", data_dir, out, {}) == "written"
    before = spark.read.parquet(os.path.join(out, "page_views")).agg(F.sum("pv")).first()[0]
    assert cli.run_batch(spark, "page_views", data_dir, out, {}) == "skipped"
    shutil.copy(source, os.path.join(data_dir, "user_behavior.parquet", "b.parquet"))
    assert cli.run_batch(spark, "page_views", data_dir, out, {}) == "written"
    assert spark.read.parquet(os.path.join(out, "page_views")).agg(F.sum("pv")).first()[0] == 2 * before
