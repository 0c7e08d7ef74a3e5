"""Odd customer messages, running maxima over many buckets, and lookups of a service that hangs."""

import os
import random
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.late import running_max
from tidemark.operators.lookup import async_lookup
from tidemark.plans.customers import parse_customer_messages

# Messages made up for the test: payload, status, cust_id, cust_key.
MESSAGES = [
    ('{"custId":"a"}', "ok", "a", "a|null|null"),
    ('{"custId":"a"} xyz', "rejected", None, None),
    ('{"custId":"a"}, {"b":1}', "rejected", None, None),
    ('{"custId":"a"}, "k": 3', "rejected", None, None),
    ('{"custId":"a"}} x', "rejected", None, None),
    ('{"custId":"a"}], [1', "rejected", None, None),
    ('{"custId":"a","custId":"b"}', "ok", "b", "b|null|null"),
    ('{"custId":1.50,"custInfo":1e3,"custPhone":-0}', "ok", "1.50", "1.50|1e3|-0"),
    ('{"custId":"x: 12, \\"7\\" 8","custInfo":{"a":1,"a":2},"custPhone":[1]}', "ok", 'x: 12, "7" 8', 'x: 12, "7" 8|null|null'),
    ('{"custId":{"a":1,"a":2}}', "ok", "null", "null|null|null"),
    (' {"custId":null,"custInfo":true} ', "ok", None, "null|true|null"),
    ('{"custId":" 5"}', "ok", " 5", " 5|null|null"),
    ("{'custId':'a'}", "rejected", None, None),
    ('{"custId":NaN}', "rejected", None, None),
    ('{"custId":01}', "rejected", None, None),
    ("{}", "ok", None, "null|null|null"),
    ("[]", "rejected", None, None),
    ("null", "rejected", None, None),
    ("", "rejected", None, None),
    (None, "rejected", None, None),
]


def test_customer_messages_are_whole_objects_with_number_text(spark):
    msgs = spark.createDataFrame([(i, m[0]) for i, m in enumerate(MESSAGES)], "msg_offset long, payload string")
    got = parse_customer_messages(msgs).orderBy("msg_offset").select("payload", "status", "cust_id", "cust_key")
    assert [tuple(r) for r in got.collect()] == MESSAGES


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_max_across_buckets_and_groups(spark, inclusive):
    rng = random.Random(5)
    orders = [rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 15)) for _ in range(300)] + [7, 7, 7]
    rows = [(i, o, rng.choice([None, rng.randrange(1000)])) for i, o in enumerate(orders)]
    df = spark.createDataFrame(rows, "id int, at long, v long")
    got = {r["id"]: r["top"] for r in running_max(df, F.col("v"), F.col("at"), 10, "top", inclusive).collect()}
    want = {i: max((v for _, p, v in rows if v is not None and (p < o or inclusive and p == o)), default=None) for i, o, _ in rows}
    assert got == want


def test_hanging_calls_keep_their_places_and_keys_are_looked_up_once(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-calls-")

    def client():
        lock, running = threading.Lock(), [0]

        def call(key):
            with lock:
                running[0] += 1
                with open(os.path.join(folder, f"{os.getpid()}-{threading.get_ident()}"), "a") as log:
                    log.write(f"{key} {running[0]}\n")
            time.sleep(0.6 if key is not None and key % 2 else 0)
            with lock:
                running[0] -= 1
            return None if key is None else key * 10
        return call

    keys = spark.range(0, 400, numPartitions=4).select("id", F.when(F.col("id") < 390, F.col("id") % 40).alias("k"))
    got = async_lookup(keys, "k", client, "v", T.LongType(), max_in_flight=3, timeout_s=0.2).collect()
    assert sorted((r["id"], r["v"]) for r in got) == [(i, i % 40 * 10 if i < 390 else None) for i in range(400) if i >= 390 or i % 2 == 0]
    calls = [line.split() for name in os.listdir(folder) for line in open(os.path.join(folder, name))]
    assert len(calls) == 41 and max(int(n) for _, n in calls) <= 3
