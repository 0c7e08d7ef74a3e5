import random
import re

import pytest
from table_folders import data_root

from tidemark.llm.ngram_join import similar_documents, similarity_report

DOCS = "doc_id long, text string, node string, component string"


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(rows, k, percent):
    """Every pair by an index of shingles, then components."""
    sets = {i: shingles(t, k) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if len(sets[b]) * percent > 100 * len(sets[a]):
                break
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


def made_up_rows(seed):
    """Made-up texts: copies, copies with a few words changed, cut or added, short ones, and shared passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    bases = [[word() for _ in range(rng.choice([3, 6, 9, 14, 25, 60, 200]))] for _ in range(40)]
    rows = [(1000, None), (1001, " \n"), (1002, "One"), (1003, "one")]
    for i in range(700):
        words = list(rng.choice(bases)) if rng.random() < 0.8 else [word() for _ in range(30)] + bases[0]
        for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = [word().upper()] * rng.randrange(2)
        rows.append((i, rng.choice([" ", "\n"]).join(words)))
    return rows


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (2, 80), (5, 80)])
def test_equals_brute_force(spark, k, percent):
    rows = made_up_rows(k)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    assert sorted(map(tuple, similar_documents(docs, k, percent).collect())) == brute_force(rows, k, percent)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(2, "a b c d e f g"), (1, "A b c d e f g"), (2, "a b c d e f g"), (None, "a b c d e f g"), (None, "x y"), (None, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], DOCS)
    got = sorted(similar_documents(docs).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [
        ("1", "1"), ("2", "1"), ("2", "1"), ("None", "1"), ("None", "None"), ("None", "None")]
    assert similar_documents(docs.limit(0)).count() == 0


def test_report_over_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similarity_report(spark, folder).collect())) == brute_force(rows, 4, 85)
