"""Whole Arrow text columns as flat byte arrays, for numpy work on all rows at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
"""Space, tab, line feed, vertical tab, form feed and carriage return; no byte of a longer UTF-8 character is one."""


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column: row i is bytes[offsets[i]:offsets[i+1]]; a null row is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return held, at - at[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(mask of word bytes, mask of first bytes of words); a word never spans two rows."""
    inside = ~_SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[rows] = inside[rows]
    return inside, first


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(begins, ends) of the stretches of marked bytes; none spans two rows."""
    bound = np.zeros(len(inside) + 1, bool)
    bound[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | bound[1:-1]
    last[:-1] &= ~inside[1:] | bound[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def strings(data: np.ndarray, inside: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of marked bytes as a column of their own."""
    bounds = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])


def portions(texts: pa.Array, limit: int):
    """(start, end) of successive rows of up to ``limit`` bytes together; a longer text stands alone."""
    sizes = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield start, end
        start = end
