"""Sets of word shingles and their minhash signatures, computed for whole texts in numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

SHINGLE = 5
#: Words whose hashes a worker remembers; it forgets all of them when there are more.
WORDS = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that close ones get unrelated values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()
_odd = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return text.encode().lower().split()


def shingle_set(words: list[bytes]) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; fewer words are one shingle, none are none."""
    codes = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(codes))
    if not size:
        return codes
    total = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for k in range(size):
        total += codes[k:len(codes) - size + 1 + k] * _odd[k]
    return np.unique(mix(total + np.uint64(size)))


def signature(shingles: np.ndarray, coordinates: int, rows: int) -> np.ndarray:
    """Minhash coordinates of a set that isn't empty: two sets of similarity s agree in each with chance s ** rows."""
    least = np.full(coordinates * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    factors = _odd[SHINGLE:SHINGLE + len(least), None]
    for at in range(0, len(shingles), 4096):
        part = shingles[None, at:at + 4096] * factors
        part ^= part >> np.uint64(29)
        np.minimum(least, (part * np.uint64(0x9E3779B97F4A7C15)).min(axis=1), out=least)
    grouped = mix(least).reshape(coordinates, rows)
    return mix((grouped * _odd[:rows]).sum(axis=1, dtype=np.uint64))


def text_key(words: list[bytes]) -> bytes:
    """A 128-bit hash that equal word sequences share."""
    return xxh3_128_digest(b" ".join(words))
