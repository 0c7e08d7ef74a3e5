"""Hashes of words and of runs of words, computed with numpy for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64
#: Bytes between words: white space only, or everything in ASCII but digits and letters.
SPACES = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(maxsize=2)
def _byte_tables(between: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, the same for both cases of A-Z; which bytes lie between words."""
    value = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    value[65:91] = value[97:123]
    blank = np.zeros(256, bool)
    blank[list(between)] = True
    return value, blank


_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def _powers_up_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, _U)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers


def word_hashes(texts: list[str | None], between: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words end in them."""
    value, is_between = _byte_tables(between)
    parts = [(t or "").encode("utf-8", "replace") + b" " for t in texts]
    raw = np.frombuffer(b" " + b"".join(parts), np.uint8)
    power, inverse = _powers_up_to(len(raw) + 1)
    blank = is_between[raw]
    edge = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    first, last = edge[::2], edge[1::2]
    upto = np.cumsum(value[raw] * power[: len(raw)])
    word = mix((upto[last - 1] - upto[first - 1]) * inverse[first])
    return word, np.searchsorted(first, np.cumsum([len(p) for p in parts]) + 1)


def run_hashes(word: np.ndarray, words: int) -> np.ndarray:
    """A hash for each run of ``words`` consecutive words."""
    run = np.zeros(max(len(word) - words + 1, 0), _U)
    for i in range(words):
        run += word[i: i + len(run)] * _U((_BASE * (2 * i + 3)) % 2**64 | 1)
    return mix(run)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one run."""
    word, ends = word_hashes(texts)
    run = run_hashes(word, words)
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            out.append(np.unique(run[start: end - words + 1]))
        elif end > start:
            out.append(run_hashes(word[start:end], end - start))
        else:
            out.append(np.empty(0, _U))
        start = end
    return out
