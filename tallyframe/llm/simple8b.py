"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word select how many values share its 60 data bits.
Values too wide for 60 bits go to a list of exceptions, and their word holds
the place in that list.  Both directions work on whole arrays.
"""

from __future__ import annotations

import numpy as np

# selector -> (values in a word, bits of each)
LAYOUTS = {
    0: (1, 60),  # a place in the list of exceptions
    1: (120, 0),
    2: (60, 1),
    3: (30, 2),
    4: (20, 3),
    5: (15, 4),
    6: (12, 5),
    7: (10, 6),
    8: (8, 7),
    9: (7, 8),
    10: (6, 10),
    11: (5, 12),
    12: (4, 15),
    13: (3, 20),
    14: (2, 30),
    15: (1, 60),
}
# Each window is the join of two shorter ones.
_HALVES = {2: (1, 1), 3: (2, 1), 4: (2, 2), 5: (4, 1), 6: (4, 2), 7: (4, 3), 8: (4, 4), 10: (8, 2), 12: (8, 4), 15: (8, 7), 20: (10, 10), 30: (15, 15), 60: (30, 30), 120: (60, 60)}
_COUNTS = np.array([LAYOUTS[s][0] for s in range(16)])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, exceptions), both uint64, for an array of unsigned integers."""
    values = values.astype(np.uint64)
    n = len(values)
    widest = {1: np.frexp(values.astype(np.float64))[1].astype(np.uint8)}
    selector = np.where(widest[1] <= 60, 15, 0).astype(np.uint8)
    for s in range(14, 0, -1):
        count, bits = LAYOUTS[s]
        a, b = _HALVES[count]
        if count > n:
            break
        size = n - count + 1
        widest[count] = np.maximum(widest[a][:size], widest[b][a : a + size])
        fits = widest[count] <= bits
        if not fits.any():  # nor does any longer window of narrower values
            break
        selector[:size][fits] = s
    steps, at, starts = _COUNTS[selector].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    chosen = selector[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen).tolist():
        here = np.flatnonzero(chosen == s)
        count, bits = LAYOUTS[s]
        if s == 0:
            words[here] |= np.arange(len(here), dtype=np.uint64)
            continue
        for i in range(count if bits else 0):
            words[here] |= values[first[here] + i] << np.uint64(i * bits)
    return words, values[first[chosen == 0]]


def decode(words: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """The values that ``encode`` packed, as uint64."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selector])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    starts = ends - _COUNTS[selector]
    data = words & np.uint64((1 << 60) - 1)
    for s in np.unique(selector).tolist():
        here = selector == s
        count, bits = LAYOUTS[s]
        if s == 0:
            out[starts[here]] = exceptions[data[here].astype(np.int64)]
            continue
        for i in range(count if bits else 0):
            out[starts[here] + i] = (data[here] >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)
    return out
