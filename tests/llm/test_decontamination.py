import hashlib
import random
import re

import pytest
from table_folders import data_root

from tidemark.llm.decontamination import benchmark_passages, contamination_report

DOCS, ITEMS = "doc_id long, text string, item_id string, row string", "item_id long, text string, doc_id string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, size=10):
    """Looks up every run of words of every document among the items' windows."""
    windows = {}
    for item, text in items:
        words = split(text)
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (which := windows.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= which
        out.append((doc, len(words), len(hit), sorted(i for i in found if i is not None)))
    return sorted(out, key=str)


def answer(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    """Made-up texts of few words, so that windows overlap, repeat and share their shingles."""
    rng = random.Random(seed)
    draw = lambda n: [rng.choice(["a", "B", "c", "é", "0"]) if rng.random() < 0.5 else rng.choice("xyz") * 2 for _ in range(n)]
    items = [(i, " ".join(draw(rng.choice([1, 3, 5, 7, 10, 12, 40])) if i > 2 else ["a"] * 30)) for i in range(40)]
    items += [(3, items[5][1]), (None, items[6][1]), (50, None), (51, "-- "), (52, items[5][1])]
    items = [(i, t) for i, t in items if seed or len(split(t)) != 1]
    docs = [(1000, None), (1001, ""), (1002, "..."), (None, items[4][1])]
    for i in range(200):
        words = draw(rng.choice([0, 5, 9, 60]))
        for _ in range(rng.randrange(3)):
            words += split(rng.choice(items)[1]) + draw(rng.randrange(4))
        docs.append((i % 190, rng.choice([" ", ", ", "\n"]).join(words)))
    got = benchmark_passages(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS), spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    assert answer(got) == brute_force(docs, items)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b", "x", "y")], DOCS), spark.createDataFrame([(1, "a b", "x")], ITEMS)
    assert answer(benchmark_passages(docs, items.limit(0))) == [(1, 2, 0, [])]
    assert benchmark_passages(docs.limit(0), items).count() == 0
    [row] = benchmark_passages(docs, items).collect()
    assert (row.passages, row["items"]) == ([(0, 2)], [1])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_over_the_tables(spark, name):
    folder = f"{data_root()}/{name}"
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect()] for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = [(d, n, hit, len(i), hashlib.sha256(",".join(sorted(map(str, i))).encode()).hexdigest(), hit > 0) for d, n, hit, i in brute_force(docs, items)]
    assert any(w[-1] for w in want)
    assert sorted(map(tuple, contamination_report(spark, folder).collect()), key=str) == sorted(want, key=str)
