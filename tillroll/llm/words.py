"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

A word is a run of bytes other than space and the controls ``\\t`` to ``\\r``.
Its hash is a polynomial over the UTF-8 bytes, read off one running sum for the
whole slice, so no Python object is made per word. Two different words or
shingles share a hash with a probability of about 2**-60.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.batches import text_bytes, text_offsets

SHINGLE_WORDS = 5

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20_260_622)
_AS_IS = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _AS_IS.copy()
_LOWER[65:91] = _AS_IS[97:123]
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 & ~7 | 3
_BLOCK = 1 << 18
_POWERS = np.cumprod(np.full(_BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(_BLOCK, pow(_BASE, -1, 2**64), np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a run of texts: a hash each, their bytes' range, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray  # one more than there are texts
    begins: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def read_words(texts: pa.Array, lower: bool) -> Words:
    """Hash every word of the texts; ``lower`` treats A-Z as a-z."""
    data, offsets = text_bytes(texts), text_offsets(texts)
    filled = ~_BLANK[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = filled[begins]
    last = filled.copy()
    last[:-1] &= ~filled[1:]
    ends = begins[1:] - 1
    last[ends] = filled[ends]
    word_from, word_to = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.zeros(len(word_from), np.uint64)
    table = _LOWER if lower else _AS_IS
    k = 0
    while k < len(word_from):
        # A block covers whole words; only a word longer than a block needs longer tables.
        base = word_from[k]
        stop = max(k + 1, int(np.searchsorted(word_to, base + _BLOCK, side="right")))
        size = int(word_to[stop - 1] - base)
        powers, inverses = _POWERS, _INVERSES
        if size > _BLOCK:
            powers = np.cumprod(np.full(size, _BASE, np.uint64))
            inverses = _INVERSES  # the word begins at 0
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[base : base + size]] * powers[:size], out=sums[1:])
        a, b = word_from[k:stop] - base, word_to[k:stop] - base
        hashes[k:stop] = (sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64)
        k = stop
    return Words(mix(hashes), np.searchsorted(word_from, offsets), word_from, word_to)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words within a text, and the place of each run's first word.

    A text with one to four words has one shingle: its whole sequence.
    """
    w, n = words.hashes, len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    counts = words.counts
    owner_end = np.repeat(words.starts[1:], counts)
    at = np.flatnonzero(np.arange(n) + SHINGLE_WORDS <= owner_end)
    total = np.zeros(len(at), np.uint64)
    for j in range(SHINGLE_WORDS):
        total += w[at + j] * _PLACES[j]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for j in range(SHINGLE_WORDS - 1):
            has = counts[short] > j
            whole[has] += w[words.starts[short[has]] + j] * _PLACES[j]
        whole += counts[short].astype(np.uint64)
        at = np.concatenate([at, words.starts[short]])
        order = np.argsort(at, kind="stable")
        total, at = np.concatenate([total, whole])[order], at[order]
    return mix(total), at


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of lower-cased words, ascending, end to end, and their offsets."""
    words = read_words(texts, lower=True)
    hashes, at = shingles(words)
    cuts = np.searchsorted(at, words.starts)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate([np.zeros(0, np.uint64), *sets]), offsets
