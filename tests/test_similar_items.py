"""Similar items equal a pair-by-pair count, however few items make a user busy."""

import random
from collections import defaultdict

import pytest

from tidemark.operators.similarity import similar_items


def _pair_by_pair(rows, n):
    users = defaultdict(set)
    for item, user in rows:
        if item is not None and user is not None:
            users[item].add(user)
    out = set()
    for item, mine in users.items():
        scored = []
        for other, theirs in users.items():
            if other != item and mine & theirs:
                scored.append((-len(mine & theirs) / len(mine | theirs), other, len(mine & theirs)))
        out |= {(item, k + 1, other, both, -score) for k, (score, other, both) in enumerate(sorted(scored)[:n])}
    return out


@pytest.mark.parametrize("busy", [1, 8, 30, 1000])
def test_equals_pair_by_pair_count(spark, busy):
    rng = random.Random(5)
    rows = [(int(rng.paretovariate(0.7)) % 90, rng.randrange(60)) for _ in range(500)]
    rows += [(item, 100 + k) for k, share in enumerate((1.0, 0.7, 0.4)) for item in range(120) if rng.random() < share]
    rows += rows[:40] + [(None, 3), (7, None), (500, 900)]
    got = similar_items(spark.createDataFrame(rows, "i long, u long"), "i", "u", n=5, busy=busy).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _pair_by_pair(rows, 5)


def test_no_rows(spark):
    assert similar_items(spark.createDataFrame([], "i long, u long"), "i", "u").count() == 0
