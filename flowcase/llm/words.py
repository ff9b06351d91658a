"""Word and shingle hashes of whole texts, the same in every process."""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: Words a table remembers before it starts afresh, which bounds a worker's memory.
REMEMBERED = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of each word, computed once while it is remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, size: int, table: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text of fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    hashes = table.of(ascii_words(text))
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs * GOLDEN + hashes[k : k + len(runs)])
    return np.unique(runs)
