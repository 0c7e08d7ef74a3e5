import numpy as np
from pyspark.sql import functions as F
from table_folders import data_root

from tidemark.llm import exact_search
from tidemark.llm.exact_search import top_inner_products, top_products_report
from tidemark.llm.nearest import nearest, neighbours_report

VECTORS = "vec_id long, embedding array<float>, score string, leaf string"


def brute_force(rows, step, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, q in zip(ids, x):
        if i % step == 0:
            s = (x * q).sum(axis=1)
            order = [j for j in np.lexsort((ids, -s)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), s[j]) for j in order]
    return out


def by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def table(spark, folder):
    return [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]


def test_exact_products_over_the_tables(spark, monkeypatch):
    folder = f"{data_root()}/sf0.01"
    want = brute_force([(i, np.floor(np.array(v, float) * 256)) for i, v in table(spark, folder)], 50, 5)
    assert by_query(top_products_report(spark, folder)) == want
    for name, size in (("SHARD", 60), ("LEAF", 8), ("QUERIES", 100), ("RUN", 2)):  # many shards, deep trees
        monkeypatch.setattr(exact_search, name, size)
    assert by_query(top_products_report(spark, folder)) == want


def test_neighbours_over_the_tables(spark):
    folder = f"{data_root()}/sf0.1"
    want, got = brute_force(table(spark, folder), 20, 20), by_query(neighbours_report(spark, folder))
    assert got.keys() == want.keys()
    hits = sum(len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_odd_vectors_ties_and_few_rows(spark):
    # Made-up vectors: many equal ones, and ones that take no part.
    rows = [(i, [1.0, 2.0], "x", "y") for i in range(40)] + [(40, [3.0, 0.5], "x", "y"), (41, [0.0, 0.0], "x", "y")]
    odd = [(42, None, "", ""), (43, [1.0, None], "", ""), (44, [float("nan"), 1.0], "", ""), (45, [float("inf"), 1.0], "", ""), (None, [1.0, 1.0], "", ""), (46, [], "", "")]
    df = spark.createDataFrame(rows + odd, VECTORS)
    is_query = F.col("vec_id") % 20 == 0
    want = brute_force([r[:2] for r in rows], 20, 5)
    assert by_query(top_inner_products(df, is_query, 5)) == want
    assert by_query(nearest(df, is_query, 5)) == want
    few = df.where("vec_id in (0, 40)")
    assert {q: len(v) for q, v in by_query(nearest(few, is_query, 5)).items()} == {0: 1, 40: 1}
    for search in (nearest, top_inner_products):
        assert search(df.limit(0), is_query, 5).count() == 0


def test_repeated_rows_and_ids(spark):
    """Made-up rows: a query and a candidate that come three times, and an id with two vectors."""
    rows = [(0, [1.0, 0.0]), (7, [5.0, 0.0]), (9, [4.0, 1.0]), (18, [3.0, 0.0]), (21, [2.0, 0.0])]
    repeated = [*rows, rows[0], rows[0], rows[2], rows[2], (0, [9.0, 9.0])]
    df = spark.createDataFrame([(*r, "x", "y") for r in repeated], VECTORS)
    for search in (nearest, top_inner_products):
        assert by_query(search(df, F.col("vec_id") % 20 == 0, 3)) == {0: [(7, 5.0), (9, 4.0), (18, 3.0)]}


def test_pairs_of_shards_and_query_blocks_are_not_sorted(spark, capsys):
    """Each pair holds a whole shard: sorting them would write the table once for each block of queries."""
    df = spark.createDataFrame([(i, [1.0, float(i)], "x", "y") for i in range(40)], VECTORS)
    top_inner_products(df, F.col("vec_id") % 20 == 0, 3).explain()
    operators = [line.split("- ")[-1].split()[0] for line in capsys.readouterr().out.splitlines() if "- " in line]
    below = operators[operators.index("MapInArrow") + 1:]
    assert below[:2] == ["Project", "CartesianProduct"]
