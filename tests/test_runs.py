"""Offers accepted in parallel pieces equal the rule applied row by row, one key holding most rows."""

import random

import pytest

from tidemark.operators.runs import accept_offers

ROWS = "user string, t long, seq long, offers boolean, clears boolean, accepted_before string"


def row_by_row(rows, quota, expiry):
    out, state = [], {}
    for user, t, seq, offers, clears, _ in sorted(rows, key=lambda r: (str(r[0]), r[1], r[2])):
        count, last, first = state.get(user, (0, 0, None))
        if count and t >= last + expiry or clears:
            count = 0
        if offers:
            first = first if count else seq
            out.append((seq, count < quota, count, first))
            count, last = (count + 1, t) if count < quota else (count, last)
        state[user] = count, last, first
    return sorted(out)


@pytest.mark.parametrize(("quota", "expiry", "gap"), [(1, 5, 2), (1, 10, 30), (10, 10, 1), (3, 7, 3), (4, 3600, 600), (2, 40, 15)])
def test_equals_the_rule_row_by_row(spark, quota, expiry, gap):
    """Made-up rows: a user without a quiet moment over six hours, others with few rows, and rows without a user."""
    rng, rows = random.Random(quota * expiry), []
    for user in ["busy", None, *"abcdefgh"]:
        t = rng.randrange(3000, 3700)
        for _ in range(20_000 // gap if user == "busy" else 60):
            t += rng.randrange(2 * gap) if rng.random() < 0.999 else 2 * expiry
            offers = rng.random() < 0.9
            rows.append((user, t, len(rows) * 7, offers, not offers and rng.random() < 0.05, "x"))
    rng.shuffle(rows)
    got = accept_offers(spark.createDataFrame(rows, ROWS), ["user"], "t", "seq", "offers", "clears", quota, expiry)
    assert sorted((r.seq, r.accepted, r.prior, r["first"]) for r in got.collect()) == row_by_row(rows, quota, expiry)


def test_no_rows(spark):
    assert accept_offers(spark.createDataFrame([], ROWS), ["user"], "t", "seq", "offers", "clears", 1, 5).count() == 0
