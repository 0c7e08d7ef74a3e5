from table_folders import data_root

from tidemark.llm.language import identify, language_report, train

DOCS = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark):
    folder = f"{data_root()}/sf0.01"
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in language_report(spark, folder).collect() if r.held_out]
    assert len(held) > 250 and sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.95 * len(held)


def test_odd_rows_and_no_labels(spark):
    # Made-up texts in two made-up languages.
    rows = [(i, ("uzo kari mazu " if i % 2 else "ssthk vrmpf ") * 20, "a" if i % 2 else "b", "x") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    odd = spark.createDataFrame([(1, None, None, None), (1, "", "a", "x"), (None, "12 ² !", "a", "x"), (3, "uzo kari " * 30_000, None, "x"), (4, "é", "", "x")], DOCS)
    got = identify(odd, train(docs)).collect()
    assert [r.lang_pred for r in got[:4]] == ["und", "und", "und", "a"] and got[4].lang_pred in ("a", "b")
    assert all(0 <= r.lang_score <= 1 for r in got) and identify(odd.limit(0), None).count() == 0
    assert {r.lang_pred for r in identify(docs, train(docs.where("lang is null"))).collect()} == {"und"}
