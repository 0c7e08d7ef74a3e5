from table_folders import data_root

import corpus_pipeline


def test_all_stages_over_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokens = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in tokens.select("doc_id").distinct().collect()}
    assert 300 < len(ids) < docs.count() and tokens.where("n_tokens = 0").count() <= 3
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0, name
        if name != "tokens":
            assert stage(spark, empty, folder).columns == docs.columns


def test_one_document_stays_of_repeated_and_missing_ids(spark):
    # Made-up documents: repeated rows, copies without an id, and an id with two texts.
    texts = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcd"}
    near = texts["a"] + " more"
    rows = [(1, texts["a"])] * 3 + [(None, texts["a"]), (None, near), (2, near)] + [(None, texts["b"])] * 3 + [(3, texts["c"]), (3, texts["d"])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, texts["b"]), (1, texts["a"]), (3, texts["c"]), (3, texts["d"])]
