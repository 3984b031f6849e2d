"""Sets of word shingles as hashes, and their MinHash signatures, for whole Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyframe.llm.textbytes import flat, word_starts

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[1], np.full(max(n - 1, 0), base, np.uint64)]).astype(np.uint64))


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the distinct 32-bit hashes of each row's runs of ``words`` words, ascending.

    Words are runs without white space, A-Z in lower case.  A text with fewer
    words is one shingle, and one without words has none.
    """
    data, offsets = flat(texts)
    inside, first = word_starts(data, offsets)
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    word = np.cumsum(first) - 1
    place = np.arange(len(data)) - starts[np.maximum(word, 0)]
    place[~inside] = 0
    value = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(0x100000001B3, int(place.max()) + 1)[np.maximum(place, 0)]
    value[~inside] = 0
    hashed = _mixed(np.add.reduceat(value, starts))
    row = np.searchsorted(offsets, starts, side="right") - 1
    count = np.bincount(row, minlength=len(texts))
    nth = np.arange(len(starts)) - (np.cumsum(count) - count)[row]
    total = np.zeros(len(starts), np.uint64)
    for i, power in enumerate(_powers(int(_ODD), words)):
        same = np.flatnonzero(nth + i < count[row])
        total[same] += hashed[same + i] * power
    whole = nth <= np.maximum(count[row] - words, 0)
    keys = np.unique((row[whole].astype(np.uint64) << np.uint64(32)) | (_mixed(total[whole]) >> np.uint64(32)))
    return keys.astype(np.uint32), np.searchsorted(keys >> np.uint64(32), np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """MinHash values, one row for each set; an empty set has all ones."""
    out = np.full((len(offsets) - 1, size), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        seeds = _mixed(np.arange(1, 2 * size + 1, dtype=np.uint64) * _ODD).astype(np.uint32).reshape(2, size)
        for i in range(size):
            x = (hashes ^ seeds[0, i]) * (seeds[1, i] | np.uint32(1))
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            x ^= x >> np.uint32(13)
            out[full, i] = np.minimum.reduceat(x, offsets[:-1][full])
    return out


def set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Two 64-bit sums that tell different sets apart, one row for each set."""
    out = np.zeros((len(offsets) - 1, 2), np.uint64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        for i, shift in enumerate(_powers(int(_ODD), 3)[1:]):
            out[full, i] = np.add.reduceat(_mixed(hashes.astype(np.uint64) + shift), offsets[:-1][full])
    return out.view(np.int64)
