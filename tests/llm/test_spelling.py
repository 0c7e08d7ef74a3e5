import random
from collections import Counter

import pytest

from tidemark.llm import spelling
from tidemark.llm.spelling import spelling_forms, words_of

WORDS = "word string, n string, form string, cell string"


def edits(word, letters):
    """All strings one inserted, deleted or replaced letter away."""
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    for c in letters:
        out |= {word[:i] + c + word[i:] for i in range(len(word) + 1)} | {word[:i] + c + word[i + 1:] for i in range(len(word))}
    return out - {word}


def brute_force(words, shortest, least, ratio):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= shortest and c >= least}
    letters, forms, near = set("".join(n)), {}, {}
    for w in n:
        near[w] = [v for v in edits(w, letters) if v in n]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        forms[w] = best if best and n[best] >= ratio * n[w] else None
    out = []
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n[w], len(near[w]), n.get(forms[w])))
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_equals_brute_force(spark, monkeypatch, small):
    """Made-up words of few letters, many with the same ones, some very long; with small cells there are many of them."""
    if small:
        for name, size in (("CELL", 40), ("LEAF", 3), ("SAMPLED", 8)):
            monkeypatch.setattr(spelling, name, size)
    rng = random.Random(1)
    words = []
    for base in ["".join(rng.choices("aabcéÿ×z", k=rng.choice([3, 4, 5, 6, 9]))) for _ in range(150)] + ["ab" * 300, "ccccccc"]:
        words += [base] * rng.choice([1, 4, 60, 500])
        for _ in range(12):
            words += [rng.choice(sorted(edits(base, "abÿ")))] * rng.choice([1, 2, 5, 40])
    words += ["".join(w) for w in __import__("itertools").permutations("abcdef", 6) for _ in range(2)] + [None, "", "a"]
    got = spelling_forms(spark.createDataFrame([(w, "x", "y", "z") for w in words], WORDS), shortest=3)
    want = brute_force(words, 3, 2, 10)
    assert len({w[2] for w in want}) < len(want) and any(w[1] != w[2] for w in want if w[1])
    assert sorted(map(tuple, got.collect())) == want


def test_words_and_no_rows(spark):
    texts = spark.createDataFrame([("Ärger, ÉTÉ-naïve x2Abc",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(words_of("text")).collect()] == [["Ärger", "ÉtÉ", "naïve", "x", "abc"], None, []]
    assert texts.select(words_of("text", 4)).first()[0] == ["Ärger", "naïve"]
    assert spelling_forms(spark.createDataFrame([], WORDS)).count() == 0
