import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_folders import data_root

from tidemark.llm import hard_negatives as module
from tidemark.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, window string, shard string, best string"


def brute_force(rows, step, positives=5, negatives=3, lowest=50, highest=95):
    """Scores every row for every anchor. ``rows``: (id, vector, label), each id once."""
    rows = [(i, np.array(v, float), label) for i, v, label in rows]
    out = []
    for anchor, q, own in rows:
        if anchor % step:
            continue
        scored = sorted((-(q @ v), i, label) for i, v, label in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and lowest * -p <= 100 * -s[0] <= highest * -p][:negatives]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def answer(df):
    return sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in df.collect())


@pytest.mark.parametrize("small", [False, True])
def test_whole_numbers_with_ties_equal_brute_force(spark, monkeypatch, small):
    """Made-up vectors of few whole numbers, so that scores tie and fall on the windows' borders; small parts make many shards."""
    if small:
        for name, size in (("SHARD", 30), ("ANCHORS", 4), ("RUN", 2), ("CODES", 4), ("STEP", 5), ("SAMPLE", 50)):
            monkeypatch.setattr(module, name, size)
    rng = random.Random(3)
    rows = [(i, [float(rng.randrange(-3, 9)) for _ in range(5)], rng.choice([1, 1, 1, 2, 3, -4])) for i in range(400)]
    odd = [(401, [1.0] * 5, None), (402, None, 1), (403, [1.0, None, 1.0, 1.0, 1.0], 1), (404, [float("nan")] * 5, 1), (None, [1.0] * 5, 1), (405, [], 1), (410, [1.0], 1)]
    df = spark.createDataFrame([(*r, "x", "y", "z") for r in [*rows, *odd, rows[0], rows[0], rows[7]]], VECTORS)
    assert answer(hard_negatives(df, F.col("vec_id") % 10 == 0)) == brute_force(rows, 10)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(i, [1.0, i / 8], i % 2, "x", "y", "z") for i in range(4)], VECTORS)
    assert answer(hard_negatives(df, F.col("vec_id") == 0)) == brute_force([(i, [1.0, i / 8], i % 2) for i in range(4)], 4)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(df.where("vec_id = 1"), F.lit(True)).count() == 0


def test_over_the_tables(spark):
    df = spark.read.parquet(f"{data_root()}/sf0.1/embeddings.parquet").withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * 256).cast("double")))
    rows = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    want = brute_force(rows, 50)
    assert want and answer(hard_negatives(df, F.col("vec_id") % 50 == 0)) == want
