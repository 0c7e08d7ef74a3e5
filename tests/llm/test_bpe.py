import hashlib
import os
import random

import numpy as np
from table_folders import data_root
from tokenizers import Tokenizer

from tidemark.llm import bpe
from tidemark.llm.bpe import decode, default_vocabulary, encode, token_report

ODD = [None, "", "  ", "aaaa aaaaa aaaaaaaa", "It's WE'LL they're can't 'S", "ΑΣ ΣΑΣ. İstanbul ǅ ŉ", "éà ́x ﬁ Å",
       "a\x1cb\x1d c\x85d e　f", "<|endoftext|>x<|startoftext|> <|endoftext|", "12345 ١٢ ² ⅷ x1y2", "日本語のテキスト 🙂👩‍👩‍👧", "a" * 5000,
       "ab" * 4000 + "!" * 999, "Don't—stop… (now)</w>", "﻿​ zero", "ẞß ſt K"]


def test_equals_the_tokenizers_library(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("aab'sStT tre nm.1é́Σ\n<|>", k=rng.randrange(200))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string").repartition(3)
    own = Tokenizer.from_file(default_vocabulary())
    for r in decode(encode(df)).collect():
        want = own.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == want, r.text
        assert r.decoded == own.decode(want, skip_special_tokens=False)
    assert decode(encode(df.limit(0))).count() == 0


def test_report_over_the_tables(spark):
    folder = f"{data_root()}/sf0.01"
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = own.encode(r.text or "", add_special_tokens=False).ids
        text = own.decode(ids, skip_special_tokens=False)
        want.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, token_report(spark, folder).collect())) == sorted(want)


def test_full_store_keeps_frequent_words(monkeypatch):
    """Made-up texts with one word in all of them, new words in each, and a store that is soon full."""
    monkeypatch.setattr(bpe, "STORE_WORDS", 40)
    encoder, own, learned = bpe._Encoder(bpe.vocabulary(default_vocabulary())), Tokenizer.from_file(default_vocabulary()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda pieces: learned.extend(pieces) or learn(pieces))
    for i in range(40):
        texts = [f"often <|endoftext|>x{i} " + " ".join(f"New{i}-{j}!" for j in range(i % 7)), None, "", f"word{i // 9} often"]
        ids, ends = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [own.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert len(encoder.place) < 60
    assert learned.count("often") == 1
