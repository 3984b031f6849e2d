"""Runs of periodically repeated words.

A run with period ``p`` holds equal blocks of words at a distance of ``p``.  For
each power of two, blocks of that length look up where they occur again in the
window behind them that fits their length.  The occurrences of a block are an
interval of the suffix array, and a wavelet tree over the array gives the next
one at or after any position.  Occurrences that overlap by half or more follow
one another in equal steps, so a whole progression takes one lookup.  Every
distance found is a candidate period, and extending the pair to both sides
shows whether it is a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.textbytes import flat, portions, spans, strings, word_starts

LEAST = 12
"""Words of the shortest run."""
CHUNK = 3 << 20
"""Bytes of text worked on at once; a longer text is taken by itself, whole."""


class Wavelet:
    """Answers, for many ranges of an array of distinct places at once, which is the next place at or after a bound."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(int(len(values)).bit_length(), 1) - 1, -1, -1):
            high = (values >> bit) & 1 == 1
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~high, out=zeros[1:])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~high], values[high]])

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The least value of [low, high) that is at least ``bound``, or -1."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            up = (bound >> bit) & 1 == 1
            za, zb = zeros[a], zeros[b]
            smaller += np.where(up, zb - za, 0)
            a, b = np.where(up, a - za + zeros[-1], za), np.where(up, b - zb + zeros[-1], zb)
        missing = smaller >= high - low
        a, b, left, found = low, high, np.where(missing, 0, smaller), np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            up = left >= zb - za
            left = left - np.where(up, zb - za, 0)
            found |= up.astype(np.int64) << bit
            a, b = np.where(up, a - za + zeros[-1], za), np.where(up, b - zb + zeros[-1], zb)
        return np.where(missing | (bound >= 1 << len(self.levels)), -1, found)


class Suffixes:
    """The suffix array of ``words``, with the rank that each place had among blocks of 1, 2, 4... words."""

    def __init__(self, words: np.ndarray):
        n = self.n = len(words)
        order = np.argsort(words, kind="stable")
        ordered = words[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.searchsorted(ordered, ordered)
        self.ranks, width = [rank], 1
        while len(active := np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)):
            behind = np.zeros(len(active), np.int64)
            inside = active + width < n
            behind[inside] = rank[active[inside] + width] + 1
            key = rank[active] * (n + 1) + behind
            order = np.argsort(key, kind="stable")
            active, key = active[order], key[order]
            old = rank[active]
            rank = rank.copy()
            rank[active] = old + np.searchsorted(key, key) - np.searchsorted(old, old)
            self.ranks.append(rank)
            width *= 2
        self.array = np.empty(n, np.int64)
        self.array[rank] = np.arange(n)

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on, for a < b."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            x, y = a + length, b + length
            same = y < self.n
            same[same] = self.ranks[level][x[same]] == self.ranks[level][y[same]]
            length += same.astype(np.int64) << level
        return length

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, for a < b."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            x, y = a - length - (1 << level), b - length - (1 << level)
            same = x >= 0
            same[same] = self.ranks[level][x[same]] == self.ranks[level][y[same]]
            length += same.astype(np.int64) << level
        return length


def find_runs(words: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of every run of at least ``least`` words, by start, then period.

    A run repeats its smallest period at least twice and can't be extended.
    ``least`` is 12 or more: a run of at least 12 words always holds a block of
    four words twice, at a place that is looked at.
    """
    if least < 12:
        raise ValueError("least must be at least 12")
    text = Suffixes(words)
    tree = Wavelet(text.array)
    starts, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for level in range(2, len(text.ranks)):
        size, rank = 1 << level, text.ranks[level]
        # Blocks of this size find the periods from nearest to farthest - 1.
        nearest, farthest = (1 if level == 2 else 3 * size // 2 - 1), 3 * size - 1
        block = np.arange(0, text.n, size // 2)
        times = np.bincount(rank, minlength=text.n)[rank[block]]
        block, times = block[times > 1], times[times > 1]
        low, bound = rank[block], block + nearest
        high = low + times
        while len(block):
            at = tree.successor(low, high, bound)
            held = (at >= 0) & (at < block + farthest)
            block, low, high, at = block[held], low[held], high[held], at[held]
            if not len(block):
                break
            following = tree.successor(low, high, at + 1)
            step = np.where(following < 0, size, following - at)
            count = np.ones(len(at), np.int64)
            even = np.flatnonzero(step <= size // 2)
            count[even] += (text.ahead(at[even], at[even] + step[even]) + step[even] - size) // step[even]
            last = at + (count - 1) * step
            told = np.minimum(count, (block + farthest - 1 - at) // step + 1)
            # Where the same steps lead from the block itself to the progression, only the step is a smallest period.
            same = text.ahead(block[even], block[even] + step[even]) + step[even] >= at[even] - block[even] + size
            told[even] = np.where(same, at[even] - block[even] == step[even], told[even])
            own = np.repeat(np.arange(len(at)), told)
            nth = np.arange(len(own)) - np.repeat(np.cumsum(told) - told, told)
            starts.append(block[own])
            periods.append(at[own] + nth * step[own] - block[own])
            bound = last + 1
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start + period + text.ahead(start, start + period)
    start = start - text.behind(start, start + period)
    real = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[real], end[real], period[real]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])  # the smallest period of each stretch
    start, end, period = start[first], end[first], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """(runs, collapsed) of each text."""
    data, offsets = flat(column)
    inside, _ = word_starts(data, offsets)
    begins, ends = spans(inside, offsets)
    owner = np.searchsorted(offsets, begins, side="right") - 1
    names = strings(data, inside, begins, ends).dictionary_encode().indices.to_numpy().astype(np.int64)

    # Only texts in which four words in a row occur twice can hold a run.
    kept = np.ones(len(begins), bool)
    row, start, end, period = (np.zeros(0, np.int64) for _ in range(4))
    if len(begins) >= LEAST:
        mix = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        four = mix[:-3].copy()
        for i in range(1, 4):
            four = (four ^ (four >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mix[i : len(mix) - 3 + i]
        four = np.where(owner[:-3] == owner[3:], four + owner[3:].astype(np.uint64) * np.uint64(0x94D049BB133111EB), np.arange(len(four), dtype=np.uint64))
        order = np.argsort(four)
        twice = np.flatnonzero(four[order][1:] == four[order][:-1])
        suspect = np.zeros(len(offsets), bool)
        suspect[owner[order[twice]]] = True
        words = np.flatnonzero(suspect[owner])
        if len(words):
            # Words of different texts are different, so no run leaves its text.
            start, end, period = find_runs(owner[words] * (int(names.max()) + 1) + names[words])
            start, end = words[start], words[end - 1] + 1
            row = owner[start]
            cover = np.zeros(len(begins) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, end, -1)
            kept = np.cumsum(cover[:-1]) == 0

    text_words = np.searchsorted(begins, offsets)
    stretches = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start - text_words[row], end - start, period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(offsets))), pa.int32()), stretches)
    # Kept words with one space behind each but the last of its text.
    chosen = np.flatnonzero(kept)
    more = np.zeros(len(chosen), bool)
    more[:-1] = owner[chosen[1:]] == owner[chosen[:-1]]
    change = np.zeros(len(data) + 1, np.int32)
    change[begins[chosen]] += 1
    np.add.at(change, ends[chosen] + more, -1)
    copied = np.cumsum(change[:-1]) > 0
    data = data.copy()
    data[ends[chosen[more]]] = 0x20
    sizes = np.concatenate([[0], np.cumsum(copied)])[offsets]
    collapsed = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[copied]))
    return runs, collapsed


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, runs, collapsed) for each row.

    ``runs`` lists every stretch of at least 12 words, and at least two periods,
    that repeats with a period: ``start`` (word number from 0), ``length`` and
    the smallest ``period``, in words, by start, then period.  ``collapsed`` is
    the text with single spaces and only the first period of each run.  Words are
    separated by white space of ASCII.

    Null and empty texts have no runs and an empty ``collapsed``.  Texts of any
    length are searched whole, and one text is one row of a task.  Rows are
    independent, so repeated rows and ids, and null ids, are kept as they are.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def search(batches):
        for batch in batches:
            for start, end in portions(batch.column(1), CHUNK):
                runs, collapsed = _collapse(batch.column(1).slice(start, end - start))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), runs, collapsed.cast(pa.string())], ["id", "runs", "collapsed"])

    schema = f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(search, schema).withColumnRenamed("id", id_col)
