"""Sets of hashed word shingles, one NumPy array per text.

All words of a batch are hashed together from their bytes, so no memory of
words is kept between batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def _numbers(count: int, seed: int) -> np.ndarray:
    return mixed((np.arange(count, dtype=np.uint64) + np.uint64(seed)) * MULTIPLIER)


#: A number for each byte. White space has none, so it adds nothing to the word before it.
BYTES = _numbers(256, 1)
BYTES[[9, 10, 11, 12, 13, 32]] = 0
BYTES[65:91] = BYTES[97:123]
PLACES = _numbers(4096, 1000)


def batch_word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and where each text's words end; A-Z lower-cased, words end at ASCII white space."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    letters = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
    value = BYTES[letters]
    inside = value != 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.searchsorted(starts, 1 + np.cumsum([len(t) + 1 for t in encoded])) if encoded else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), ends
    # A byte counts by its place in the word, so that the order of letters matters.
    place = np.arange(starts[0], len(letters)) - np.repeat(starts, np.diff(np.append(starts, len(letters))))
    places = PLACES if place.max() < len(PLACES) else _numbers(int(place.max()) + 1, 1000)
    value = value[starts[0] :]
    value *= places[place]
    return mixed(np.add.reduceat(value, starts - starts[0])), ends


def word_hashes(text: str | None) -> np.ndarray:
    return batch_word_hashes([text])[0]


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width if len(total) else 0):
        total = mixed(total * MULTIPLIER + words[i : i + len(total)] + np.uint64(i + 1))
    return total


def shingle_sets(texts: Sequence[str | None], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words; a shorter text is one shingle, one without words has none."""
    words, ends = batch_word_hashes(texts)
    whole, start, out = _shingles(words, width), 0, []
    for end in ends.tolist():
        n = end - start
        out.append(np.unique(whole[start : end - width + 1] if n >= width else _shingles(words[start:end], max(n, 1))))
        start = end
    return out
