"""Restores disguised words: a noisy-channel decoder over characters.

A token such as ``1d10t``, ``m.o.r.o.n`` or ``stuuupid`` is read as a lattice in which each
character may stand for a letter, for nothing, or for fewer repeats of itself.
The best path under a character model of the corpus is the restored word.
"""

from __future__ import annotations

import re
import unicodedata
from itertools import groupby

import numpy as np

SYMBOLS = 28
"""Boundary, a to z, and any other letter."""
ORDER = 4
BEAM = 60

# Letters that a character is often written for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "к": "k", "м": "m", "т": "t", "н": "h", "в": "b",
}
MASKS = "*#%?"
"""Characters that may hide any letter."""

_EDGES = re.compile(r"^[^\w@$!|+(<€£*#]+|[\W_]{2,}$|^[\W_]{2,}|[^\w$@+|]$")
_SUSPECT = re.compile(r"[^\W\d_](?:.*[^\w'’]|.*[\d_])|[^\w'’\"-].*[^\W\d_]|\d.*[^\W\d_]|([^\W\d_])\1\1|[a-z].*[а-яі]|[а-яі].*[a-z]", re.S)
_SPACED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
_TRIPLE = re.compile(r"(.)\1\1")
_PLAIN_ACCENTS = {c: unicodedata.normalize("NFKD", chr(c))[0] for c in range(0xC0, 0x250)}
_WORD = re.compile(r"[^\W\d_]+")

_CODES = np.zeros(256, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = SYMBOLS - 1


def character_grams(data: np.ndarray) -> np.ndarray:
    """How often each run of ORDER symbols occurs in UTF-8 bytes, as a flat table of SYMBOLS ** ORDER counts."""
    code = np.concatenate([np.zeros(ORDER - 1, np.int32), _CODES[data], np.zeros(1, np.int32)])
    gram = code[: len(code) - ORDER + 1].copy()
    for i in range(1, ORDER):
        gram *= SYMBOLS
        gram += code[i : len(code) - ORDER + 1 + i]
    return np.bincount(gram, minlength=SYMBOLS**ORDER)


def character_costs(counts: np.ndarray, weight: float = 5.0) -> np.ndarray:
    """Negative log probability of each symbol after the ones before it, shorter contexts filling in for rare ones."""
    grams = counts.astype(np.float64).reshape((SYMBOLS,) * ORDER)
    likely = np.full(SYMBOLS, 1 / SYMBOLS)
    for n in range(1, ORDER + 1):
        seen = grams.sum(axis=tuple(range(ORDER - n)))
        likely = (seen + weight * likely) / (seen.sum(axis=-1, keepdims=True) + weight)
    return -np.log(likely).astype(np.float32).ravel()


def _options(char: str, repeats: int) -> list[tuple[str, float]]:
    """(letters, cost) that a run of one character may stand for."""
    if char not in READINGS:
        plain = unicodedata.normalize("NFKD", char)[0]
        char = plain if plain.isascii() and plain.isalpha() else char
    if char.isalpha() and char not in READINGS:
        return [(char, 0.0)] if repeats == 1 else [(char, 0.5 if repeats == 2 else 0.0), (2 * char, 0.0 if repeats == 2 else 0.5)]
    if char in READINGS:
        return [(letter * n, 1.0) for letter in READINGS[char] for n in range(1, min(repeats, 2) + 1)] + ([] if char.isalnum() else [("", 3.0)])
    if char in MASKS:
        return [("", 2.0), *((chr(c) * min(repeats, 2), 3.0) for c in range(97, 123))]
    return [("", 1.0)]


def restore(token: str, costs: np.ndarray) -> str:
    """The likeliest word behind a token in lower case."""
    paths = {0: (0.0, "")}  # by the last ORDER - 1 symbols
    size = SYMBOLS ** (ORDER - 1)
    for char, run in groupby(token):
        ahead: dict[int, tuple[float, str]] = {}
        options = _options(char, sum(1 for _ in run))
        for state, (cost, word) in paths.items():
            for letters, price in options:
                total, at = cost + price, state
                for c in letters:
                    gram = at * SYMBOLS + (ord(c) - 96 if "a" <= c <= "z" else SYMBOLS - 1)
                    total += float(costs[gram])
                    at = gram % size
                if at not in ahead or total < ahead[at][0]:
                    ahead[at] = (total, word + letters)
        paths = ahead if len(ahead) <= BEAM else dict(sorted(ahead.items(), key=lambda x: x[1])[:BEAM])
    return min((cost + float(costs[state * SYMBOLS]), word) for state, (cost, word) in paths.items())[1]


def words_of(token: str, costs: np.ndarray) -> set[str]:
    """The words in a token without white space, as written and, if it looks disguised, as restored."""
    token = token.lower()
    plain = token.rstrip(".,;:!?)'\"*#%&")
    if plain.isalpha() and max(plain) < "\u0250" and not _TRIPLE.search(plain):  # nothing to restore, as in nearly all tokens
        return {plain} if plain.isascii() else {plain, plain.translate(_PLAIN_ACCENTS)}
    words = set(_WORD.findall(token))
    core = _EDGES.sub("", _EDGES.sub("", token))
    if _SUSPECT.search(core):
        words.add(restore(core, costs))
    elif words and not token.isascii():
        words.update(["".join(c for c in unicodedata.normalize("NFKD", w) if not unicodedata.combining(c)) for w in words])
    return words - {""}


def spaced_tokens(text: str) -> list[str]:
    """Single characters in a row, such as ``i d i o t``, as one token each.

    The first or last may be a word of its own, as in ``a m o r o n``, so each
    row is also given without it.
    """
    rows = ["".join(m.split()) for m in _SPACED.findall(text)]
    return [token for row in rows for token in (row, row[1:], row[:-1])]
