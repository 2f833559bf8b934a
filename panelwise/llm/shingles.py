"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACE = b" \t\n\v\f\r"
#: Text hashed at once; a longer word is still hashed whole.
CHUNK = 1 << 20
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE)] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2**bits powers of ``base`` modulo 2**64."""
    powers = np.ones(1, np.uint64)
    for i in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << i, 1 << 64))])
    return powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (a finalizer of multiply and shift)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_words(data: bytes) -> np.ndarray:
    """Polynomial hashes of all words, from differences of one running sum."""
    raw = np.frombuffer(data, np.uint8)
    space = np.r_[True, _IS_SPACE[raw], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    bits = max(20, len(raw).bit_length())
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, bits)[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word (run without ASCII white space), in order, A-Z
    counting as a-z."""
    text = text.lower()
    if len(text) <= CHUNK:
        return _hash_words(text)
    found, at = [], 0
    while at < len(text):
        end = at + CHUNK
        if end < len(text):
            breaks = [i for i in (text.find(bytes([s]), end) for s in SPACE) if i >= 0]
            end = min(breaks, default=len(text))
        found.append(_hash_words(text[at:end]))
        at = end
    return np.concatenate(found)


def shingle_set(text: bytes, words: int = 3) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is
    one shingle, a text without words has none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    words = min(words, len(hashes))
    total = np.full(len(hashes) - words + 1, words, np.uint64)
    for i in range(words):
        total = mix(total * np.uint64(3) + hashes[i:len(hashes) - words + 1 + i])
    return np.unique(total)
