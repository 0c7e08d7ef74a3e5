import hashlib
from collections import defaultdict

from table_folders import data_root

from tidemark.llm.line_dedup import drop_shared_lines, shared_line_report

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, docs string, line string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, min_docs, keep_first=False):
    """Row by row: (doc_id, text that stays, lines, lines dropped)."""
    where = defaultdict(set)
    for i, t in rows:
        for k in map(key, (t or "").split("\n")):
            where[k].add(i)
    seen, out = set(), []
    for i, t in sorted(rows, key=lambda r: r[0]):
        lines, kept = (t or "").split("\n"), []
        for x in lines:
            k = key(x)
            drop = len(k) >= 1 and len(where[k]) >= min_docs and not (keep_first and k not in seen)
            seen.add(k)
            if not drop:
                kept.append(x)
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def rows_of(df):
    return sorted((r.doc_id, r.text or "", r._n_lines, r._n_dropped) for r in df.collect())


def made_up_rows():
    """Made-up texts: one line in every document, lines in 2, 3 and 4 of them, repeats and odd white space."""
    rows = [(i, f"own {i}\n Shared LINE\t\nevery third {i % 3}\npair {i // 2}\n\nown {i}") for i in range(60)]
    return rows + [(100, None), (101, ""), (102, "\n\n"), (103, "shared line"), (104, "Été\nshared line\r"), (105, "x\n" * 3000)]


def test_lines_of_many_documents_go(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA).repartition(5)
    for min_docs, first in ((3, False), (3, True), (1, False), (2, True), (21, False)):
        assert rows_of(drop_shared_lines(docs, min_docs, keep_first=first)) == expected(rows, min_docs, first)


def test_a_line_across_many_partitions(spark):
    rows = made_up_rows()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        docs = spark.createDataFrame([(*r, "a", "b") for r in rows], SCHEMA)
        for first in (False, True):
            assert rows_of(drop_shared_lines(docs, 15, keep_first=first)) == expected(rows, 15, first)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb", "", ""), (1, "a\nb", "", ""), (None, "a\nc", "", ""), (None, None, None, None)], SCHEMA)
    got = sorted((str(r.doc_id), r.text, r._n_dropped) for r in drop_shared_lines(docs, 2).select("doc_id", "text", "_n_dropped").na.fill("").collect())
    assert got == [("1", "b", 1), ("1", "b", 1), ("None", "", 0), ("None", "c", 1)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def test_report_over_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in expected(rows, 10)]
    assert sorted(map(tuple, shared_line_report(spark, folder).collect())) == want
