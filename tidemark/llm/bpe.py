"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

The distinct words of a batch are merged together: their symbols lie in one flat
array, and each numpy round merges the lowest-ranked pair of every word. Ranks come
from a binary search over the sorted keys of all pairs. Words met before come from a bounded
per-task store.

The vocabulary is a tokenizers JSON file of the kind "BPE with word ends": text in
normal form C, white space dropped, lower case, words split by the file's pattern.
Its path must be readable on every executor.

Defined results: a null or empty text has no tokens and decodes to an empty
text; null ids decode to an empty text; other columns pass through untouched.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import read

VOCABULARY = "word_bpe_49k.json"
#: Distinct words that a task keeps encoded; then it forgets the half that it met least.
STORE_WORDS = 150_000
#: Texts that are encoded together.
TEXTS = 200
#: White space for str.split() but not for the vocabulary's patterns.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_WHITE = regex.compile(r"[\t-\r \x85\xa0  -     　]+")
_NO_PAIR = np.iinfo(np.int64).max


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or else the next free one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class Vocabulary:
    """Merge rules and tokens as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = ids | self.special
        self.tokens = [""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.tokens[i] = token
        symbols = _byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], np.int64)
        self.final = np.array([ids[s + end] for s in symbols], np.int64)
        left, right, made = (np.array(x, np.int64) for x in zip(*((ids[a], ids[b], ids[a + b]) for a, b in model["merges"])))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.made = keys[order], order, made
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the pairs that begin at the places ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[found] == keys) & (word[at] == word[after]) & (at < after)
        return np.where(known, self.pair_ranks[found], _NO_PAIR)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of each word's."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self.final[np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done_word, done_symbol, done_place = [], [], []
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.r_[starts, len(word)])
            active = np.repeat(lowest != _NO_PAIR, lengths)
            if not active.all():  # words without a pair are finished
                done_word.append(word[~active])
                done_symbol.append(symbols[~active])
            hit = np.flatnonzero((rank == np.repeat(lowest, lengths)) & active)
            if hit.size:
                # Of pairs that overlap, as in "aaa", every other one merges, from the left.
                run = np.maximum.accumulate(np.where(np.r_[True, hit[1:] != hit[:-1] + 1], np.arange(hit.size), 0))
                hit = hit[(np.arange(hit.size) - run) % 2 == 0]
                symbols[hit] = self.made[rank[hit]]
                active[hit + 1] = False
            merged = (np.cumsum(active) - 1)[hit]
            symbols, word, rank = symbols[active], word[active], rank[active]
            if hit.size:  # only pairs with a merged symbol are new
                new = np.r_[merged, np.maximum(merged - 1, 0)]
                rank[new] = self._ranks(symbols, word, new)
        if not done_word:
            return np.empty(0, np.int32), np.zeros(0, np.int64)
        word, symbol = np.concatenate(done_word), np.concatenate(done_symbol)
        order = np.argsort(word, kind="stable")
        return symbol[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class _Encoder:
    """Encodes texts; keeps the ids of the white-space-separated pieces it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.place: dict[str, int] = {s: k for k, s in enumerate(vocab.special)}
        self.flat = np.array([*vocab.special.values()], np.int32)
        self.start = np.arange(len(self.place) + 1, dtype=np.int64)
        self.met = np.zeros(len(self.place), np.int64)

    def _forget(self) -> None:
        """Keep the special tokens and the pieces met most often; earlier meetings count half from now on."""
        special = len(self.vocab.special)
        most = special + np.argsort(-self.met[special:], kind="stable")[:STORE_WORDS // 2]
        keep = np.r_[:special, np.sort(most)]
        pieces = [*self.place]
        self.place = {pieces[k]: i for i, k in enumerate(keep.tolist())}
        self.flat, sizes = _gather(self.flat, self.start, keep)
        self.start = np.r_[0, np.cumsum(sizes)]
        self.met = self.met[keep] // 2

    def _pieces(self, text: str) -> list[str]:
        if "<|" in text:
            parts = self.vocab.split_special.split(text)
            if len(parts) > 1:
                return [p for i, x in enumerate(parts) for p in ([x] if i % 2 else self._pieces_plain(x))]
        return self._pieces_plain(text)

    @staticmethod
    def _pieces_plain(text: str) -> list[str]:
        return [p for p in _WHITE.split(text) if p] if _SEPARATORS.search(text) else text.split()

    def _learn(self, pieces: list[str]) -> None:
        # Lower case goes by single characters, so a final sigma stays an inner one.
        # No piece holds a line end, so all of them are changed as one text.
        lower = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower()
        words = [*map(self.vocab.pattern.findall, lower.split("\n"))]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for ws in words for w in ws))}
        ids, counts = self.vocab.merge([w.encode() for w in distinct]) if distinct else (np.empty(0, np.int32), np.empty(0, np.int64))
        use = np.fromiter(map(distinct.__getitem__, chain.from_iterable(words)), np.int64)
        flat, sizes = _gather(ids, np.r_[0, np.cumsum(counts)], use)
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, words), np.int64, len(words)))
        per_piece = np.bincount(owner, weights=sizes, minlength=len(pieces)).astype(np.int64)
        self.place.update(zip(pieces, range(len(self.place), len(self.place) + len(pieces))))
        self.flat = np.concatenate([self.flat, flat])
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(per_piece)])
        self.met = np.concatenate([self.met, np.zeros(len(pieces), np.int64)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin and end."""
        pieces = [self._pieces(t) if t else [] for t in texts]
        if len(self.place) > STORE_WORDS:
            self._forget()
        new = set().union(*pieces) - self.place.keys()
        if new:
            self._learn([*new])
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        use = np.fromiter(map(self.place.__getitem__, chain.from_iterable(pieces)), np.int64, int(sizes.sum()))
        self.met += np.bincount(use, minlength=len(self.met))
        flat, counts = _gather(self.flat, self.start, use)
        ends = np.r_[0, np.cumsum(counts)]
        return flat, ends[np.r_[0, np.cumsum(sizes)]]


def _gather(flat: np.ndarray, start: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``flat[start[i]:start[i + 1]]`` for each i in ``use`` one after the other, and their sizes."""
    sizes = start[use + 1] - start[use]
    shift = start[use] - (np.cumsum(sizes) - sizes)
    return flat[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)], sizes


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``: what the vocabulary's own tokenizer gives for each whole ``text``."""
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary(path))
        for texts in batches:
            ids, ends = zip(*(encoder.encode(texts.slice(i, TEXTS).to_pylist()) for i in range(0, max(len(texts), 1), TEXTS)))
            yield pa.chunked_array([pa.ListArray.from_arrays(pa.array(e.astype(np.int32)), pa.array(x)) for x, e in zip(ids, ends)]).combine_chunks()

    return docs.withColumn("token_ids", F.arrow_udf(_typed(run), T.ArrayType(T.IntegerType()))("text"))


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``token_ids``, special ones too, joined by blanks."""
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text = vocabulary(path).decode
        for ids in batches:
            yield pa.array([text(row.values.to_numpy()) if row.is_valid else "" for row in ids], pa.string())

    return encoded.withColumn("decoded", F.arrow_udf(_typed(run), T.StringType())("token_ids"))


def _typed(run):
    """The annotations by which Spark tells this kind of function, as objects."""
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return run


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per row its ``doc_id``, number of tokens, and digests of the ids and of the text decoded from them.

    Encodes and decodes in one pass with a few texts at a time, so neither leaves the task. Ids count
    as little-endian unsigned 32-bit integers.
    """
    path = path or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(path)
        encoder = _Encoder(vocab)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids, ends = encoder.encode(part.column("text").to_pylist())
                each = [ids[a:b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(ends)), pa.array([sha256(x.astype("<u4").tobytes()).hexdigest() for x in each], pa.string()),
                     pa.array([sha256(vocab.decode(x).encode()).hexdigest() for x in each], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of tokens and the digests of its ids and of the text that they decode to."""
    return round_trip_digests(read(spark, folder, "documents"))
