"""Word sequences as arrays of 64-bit hashes, shared by the operators that compare passages."""

from __future__ import annotations

import numpy as np
import xxhash

# Distinct words kept per task before the cache starts anew.
CACHED_WORDS = 300_000

_ALNUM = bytes(c for c in range(128) if chr(c).isalnum())
#: Lower-cases A-Z and turns every other ASCII byte that is not a letter or digit into a space.
LETTERS_AND_DIGITS = bytes(
    c if c >= 128 else ord(chr(c).lower()) if c in _ALNUM else 32 for c in range(256)
)


class WordHashes(dict):
    """Maps a word (bytes) to its 64-bit hash and remembers it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` consecutive words; empty if there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[j:j + n]
    return mix(out)
