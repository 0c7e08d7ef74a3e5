import random
import zlib

from tidemark.llm.toxicity import fold, score, train

DOCS = "doc_id long, text string, toxic string"


def made_up_tables(spark, n=1500):
    """Made-up documents of plain words; one in six holds one of two made-up insults and half of those are labelled."""
    rng = random.Random(1)
    docs, labels, truth = [], [], {}
    for i in range(n):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrs')}{rng.choice('aeiou')}" for _ in range(rng.randrange(5, 120))]
        truth[i] = rng.random() < 1 / 6
        if truth[i]:
            words.insert(rng.randrange(len(words)), rng.choice(["Zorkface!", "quimblot"]))
        docs.append((i, " ".join(words), None))
        if i % 2 == 0:
            labels.append((i, 1, int(truth[i])))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), truth


def test_finds_toxic_documents_it_has_not_seen(spark):
    docs, labels, truth = made_up_tables(spark)
    got = score(docs, train(docs, labels, fold(5) != 0)).withColumn("held_out", fold(5) == 0).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    held = [r for r in got if r.held_out]
    assert len(held) > 100 and all(0 <= r.toxicity <= 1 for r in got)
    assert sum((r.toxicity >= 0.5) == truth[r.doc_id] for r in held) >= 0.97 * len(held)


def test_odd_rows_and_missing_labels(spark):
    docs, labels, _ = made_up_tables(spark, 200)
    classifier = train(docs, labels)
    odd = spark.createDataFrame([(None, None, None), (1, "", ""), (1, "", ""), (2, "quimblot " * 100_000, "x")], DOCS)
    got = [r.toxicity for r in score(odd, classifier).collect()]
    assert got[0] == got[1] == got[2] < 0.5 and 0 <= got[3] <= 1
    for none in (labels.limit(0), labels.where("toxic = 0"), labels.selectExpr("doc_id", "quality", "cast(null as int) toxic")):
        assert all(r.toxicity < 0.5 for r in score(docs, train(docs, none)).collect())
    assert score(docs.limit(0), train(docs.limit(0), labels)).count() == 0
