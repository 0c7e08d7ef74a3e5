"""Both string hashes equal their rules over the text's UTF-16 units, and visitors are counted by them."""

from pyspark.sql import functions as F

from tidemark.functions.hashing import jvm_string_hash, polynomial_offset
from tidemark.operators.traffic import unique_visitors_bitmap
from tidemark.operators.windows import event_time

TEXTS = ["", "7", "-5", "12345678901234567890", "10.0.0.1", "a" * 300, "\x00a", "aé日", "a🙂b🙂", "￿𐀀", None]


def rule(text, base, modulus):
    h, data = 0, text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * base + int.from_bytes(data[i:i + 2])) % modulus
    return h


def test_hashes_equal_their_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    for text, java, offset in df.select("t", jvm_string_hash(F.col("t")), polynomial_offset(F.col("t"))).collect():
        if text is None:
            assert java is offset is None
        else:
            assert java % (1 << 32) == rule(text, 31, 1 << 32) and -(1 << 31) <= java < 1 << 31
            assert offset == rule(text, 61, 1 << 29)


def test_visitors_with_one_offset_count_once(spark):
    """With 4 bits many users share an offset; views without a user share one of their own."""
    rows = [(u if u % 9 else None, t) for u in range(-40, 400, 11) for t in (5, 3599, 3600 + u % 2 * 3600)] * 2
    want = {}
    for user, t in rows:
        want.setdefault(t // 3600 * 3600 + 3600, set()).add(None if user is None else rule(str(user), 61, 16))
    views = spark.createDataFrame(rows, "user_id long, ts_s long").withColumn("event_time", event_time("ts_s"))
    got = unique_visitors_bitmap(views, bits=4).select(F.unix_seconds("window_end"), "uv").collect()
    assert {r[0]: r[1] for r in got} == {end: len(offsets) for end, offsets in want.items()}
