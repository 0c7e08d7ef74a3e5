import re
from collections import defaultdict

import pytest
from table_folders import data_root

from tidemark.llm.mixing import mix, mixing_plan, mixture_report

SCHEMA = "doc_id long, source string, text string, weight string"


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares the excess again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, total = {}, set(names), sum(sizes.values())
    while left:
        rest = total - sum(full.values())
        share = {s: rest * w[s] / sum(w[x] for x in left) for s in left}
        over = {s for s in left if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= {s: most * sizes[s] for s in over}
        left -= over
    return full


def check(rows, texts):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        source, text = texts[r.doc_id]
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r.size == n and 0 <= r.taken <= 3 * n
        sizes[source] += n
        taken[source] += r.taken
        largest[source] = max(largest[source], n)
    targets = expected_targets(sizes)
    for r in rows:
        source = texts[r.doc_id][0]
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1


def test_mixture_over_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    texts = {r.doc_id: (r.source, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = mixture_report(spark, folder).collect()
    assert len(rows) == len(texts)
    check(rows, texts)
    assert sorted(rows) == sorted(mixture_report(spark, folder).collect())


def test_small_sources_stop_at_three_times_their_size(spark):
    # Made-up documents: one source holds most words, two hold few, one has none, one has no name.
    rows = [(i, "big", "w " * 50, "x") for i in range(200)] + [(1000 + i, "a", "one two", "x") for i in range(5)]
    rows += [(2000, None, "lone words here", "x"), (3000, "c", None, "x"), (3001, "c", "", "x"), (4000, "b", "t " * 900, "x")]
    plan = mixing_plan(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "doc_id", "_size size", "_source_size source_size", "_target target", "_size * _copies taken")
    check(plan.collect(), {r[0]: (r[1], r[2]) for r in rows})
    mixed = mix(spark.createDataFrame(rows, SCHEMA))
    assert mixed.columns == ["doc_id", "source", "text", "weight"]
    assert mixed.where("source = 'a'").count() == 15


def test_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x y", "")] * 4 + [(None, "a", "z", None), (None, None, None, None)], SCHEMA)
    assert mix(docs).count() >= 5
    assert mix(docs.limit(0)).count() == 0
    assert mix(docs.where("text is null")).count() == 1
