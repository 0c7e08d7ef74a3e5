import hashlib
import random
import re

from table_folders import data_root

from tidemark.llm.secrets import find_secrets, pattern_spans, secret_report, train

DOCS = "doc_id long, text string, spans string"


def plain_spans(text):
    """The patterns as they are told: match all, then drop the short ones."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    out = [(*m.span(), 0) for m in assign.finditer(text) if len(m[2]) >= 8]
    out += [(*m.span(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(out + [(*m.span(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_patterns_on_made_up_credentials():
    rng = random.Random(3)
    parts = ["password", "Token", "API_KEY", "apikey", "ſecret", " = ", ":", '"', "'", "AKIA", "AKIAABCDEFGH1234", "0123456789abcdef", "deadbeef", "x1-y_z", " ", "\n", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pattern_spans(text) == plain_spans(text)


def test_field_adds_spans_like_those_it_learned(spark):
    # Made-up credentials: the field learns from "token = ..." and should see that "session key" values look alike.
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choices("some plain words of a longer text that says nothing new today".split(), k=n))
    value = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    rows = [(i, f'{words(30)} token = "{value()}" {words(30)}' if i % 2 else words(70), "x") for i in range(300)]
    field = train(spark.createDataFrame(rows, DOCS))
    new = [(1, f"{words(20)} credential = \"{value()}\" {words(20)}", "x"), (2, words(60), "x"), (3, None, None), (3, "", None), (None, "token=12345678 " * 5000, "x")]
    got = find_secrets(spark.createDataFrame(new, "doc_id long, text string, other string"), field).collect()
    start = new[0][1].index('"')
    assert got[0].pattern_spans == "" and f":{start + 26}" in got[0].spans
    assert [r.spans for r in got[1:4]] == ["", "", ""] and got[4].pattern_spans.count("assign") == 5000
    assert find_secrets(spark.createDataFrame(new, DOCS).select("doc_id", "text").limit(0), None).count() == 0


def test_report_over_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    rows = secret_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_spans(texts[r.doc_id])
        written = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, b, k in base]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest() and set(written) <= set(r.spans.split(",")) | {""}
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == n for *_, k in base) for n in range(3))
    extra = sum("field" in r.spans for r in rows)
    assert extra <= len(rows) / 10, extra
