"""Exact token ids of whole texts, encoded once per distinct piece between spaces.

Corpora repeat most of their words, so a text is cut at its spaces and each
distinct piece goes through the tokenizers library once per worker.  A cut is
made only where no token of the library can span it:

* vocabularies that drop white space never join text across a space or line end;
* byte-level vocabularies start a token at the last space before a word, so a
  space is a cut when the next character isn't white space.

Where ids are wanted and a token that starts with a space tells where a piece
starts, the distinct pieces of many texts go through the library as one text.
"""

from __future__ import annotations

import json
import os
import re
import sys
import types
from array import array
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_ENTRIES = 600_000
"""Distinct pieces a worker remembers, about 200 bytes each; it bounds memory, not results."""

# Byte-level vocabularies write each byte as one printable character; the others follow from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_CHARACTERS[0x20])
_PROBES = ["word", "Word.", "école,", "Straße", "ÑANDÚ", "x", "thing."]

_WORD_START_SPACE = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")


def read_tokenizer(path: str) -> str:
    """The vocabulary file's JSON, small enough (under 2 MB) to travel with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def worker_memo(name: str, version: object, build: Callable[[], object]) -> object:
    """``build()`` kept by this Python worker from task to task, until another ``name`` or ``version`` takes its place.

    Jobs follow one another in the same workers, so only the last job's cache stays in memory.
    """
    # Functions travel by value, so module globals are new in every task; sys.modules is not.
    holder = sys.modules.setdefault("tallyframe_worker_memo", types.ModuleType("tallyframe_worker_memo"))
    if getattr(holder, "key", None) != (name, version):
        holder.key = holder.value = None
        holder.value = build()
        holder.key = (name, version)
    return holder.value


class PieceEncoder:
    """Encodes texts by cached pieces; equals ``encode(text, add_special_tokens=False)`` of the library.

    ``convert`` turns the ids of one piece into what is cached, such as their
    packed bytes or their number (values that add up like the ids do), and ``known`` holds pieces already converted.
    """

    def __init__(self, tokenizer_json: str, convert: Callable[[Sequence[int]], object], known: dict | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        spec = json.loads(tokenizer_json)
        # A normalizer that lowers and squeezes white space belongs to a split that drops it.
        self.keeps_space = not _drops_white_space(spec)
        self.convert = convert
        self.known = known or {}
        self.cache = dict(self.known)
        self.older: dict[str, object] = {}  # the half filled before; what is still in use moves on

        tails = {end: self._whole(["x" + end])[0][len(self._whole(["x"])[0]) :] for end in ".,"}
        self.stops = {end: convert(ids) for end, ids in tails.items()}
        spaced = [" " + p for p in _PROBES] if self.keeps_space else _PROBES
        self.by_model = [self._word(p.rstrip(".,")) + tails.get(p[-1], []) for p in _PROBES] == self._whole(spaced)

    def _whole(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _word(self, word: str) -> list[int]:
        """Ids of a word of Latin letters after a space, straight from the library's merge model.

        Such a word is one token for the splitter and has nothing to normalise but its case.
        """
        if not self.keeps_space:
            word = word.lower()
        if not word.isascii():  # plain letters stand for themselves
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return [t.id for t in self.merge(_SPACE + word if self.keeps_space else word)]

    def values_of(self, pieces: list[str]) -> dict[str, object]:
        """The converted values of pieces that follow a space, for ``known``."""
        values, others = {}, []
        for p in pieces:
            stop = self.stops.get(p[-1:])
            word = p if stop is None else p[:-1]
            # Tested before the lookup: beyond these letters a stop may change the ids of the word before it.
            if not (self.by_model and word.isalpha() and (word.isascii() or max(word) < "\u0130")):
                others.append(p)
                continue
            value = None if stop is None else self.cache.get(word)
            if value is None:
                value = self.convert(self._word(word))
            values[p] = value if stop is None else value + stop
        whole = self._whole([" " + p for p in others] if self.keeps_space else others)
        values.update(zip(others, map(self.convert, whole), strict=True))
        return values

    def __call__(self, texts: Sequence[str]) -> list[list]:
        """For each text, the converted values of its pieces in order."""
        cut = [(t if self.keeps_space else _lowered(t).replace("\n", " ")).split(" ") for t in texts]
        if self.keeps_space:
            for i, pieces in enumerate(cut):
                # An empty piece or one that starts with white space: its space belongs to a longer run.
                if "" in pieces or any(map(str.isspace, {p[0] for p in pieces if p})):
                    cut[i] = _WORD_START_SPACE.split(texts[i])
        if len(self.cache) > CACHE_ENTRIES // 2 + len(self.known):
            self.older, self.cache = self.cache, dict(self.known)
        starts = None
        if self.keeps_space:
            starts = [self.convert(ids) for ids in self._whole([pieces[0] for pieces in cut])]
            cut = [pieces[1:] for pieces in cut]
        missing = set(chain.from_iterable(cut)).difference(self.cache)
        again = self.older.keys() & missing  # reads the smaller of the two; set.intersection would read all of a dict
        self.cache.update((p, self.older[p]) for p in again)
        if new := list(missing - again):
            self.cache.update(self.values_of(new))
        get = self.cache.__getitem__
        out = [list(map(get, pieces)) for pieces in cut]
        return out if starts is None else [[s, *values] for s, values in zip(starts, out, strict=True)]


def _lowered(text: str) -> str:
    """Latin-1 text in lower case, as the vocabulary's own normalizer gives it; other text and special tokens as they are."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


def _drops_white_space(spec: dict) -> bool:
    """Whether the file's first split keeps only matches of a pattern in which no branch takes white space."""
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [spec.get("pre_tokenizer") or {}]
    return any(s.get("type") == "Split" and s.get("invert") and s.get("behavior") == "Removed" for s in steps)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


PIECES_TOGETHER = 5_000
"""Distinct pieces that go through the library as one text; it bounds memory, not results."""


_STOPS = ".,:;!?#$&"
_STOPPED = f"(?s)^(?P<word>.*[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f])(?P<stops>[{_STOPS}]+)$"


def _picked(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The ids of the pieces that ``codes`` number, one after the other."""
    n = sizes[codes]
    places = np.repeat(starts[codes] - np.cumsum(n) + n, n)
    places += np.arange(len(places))
    return ids[places]


class JointEncoder:
    """Packed ids of whole texts for vocabularies that keep white space.

    Each distinct word of the given texts is encoded once, whatever stops follow it, so many texts at a time take less work than few.
    """

    def __init__(self, encoder: PieceEncoder):
        self.whole = encoder._whole
        vocabulary = encoder.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)  # ids whose token starts with a space
        self.opens[[i for token, i in vocabulary.items() if token.startswith(_SPACE)]] = True
        added = encoder.tokenizer.get_added_tokens_decoder().values()
        self.parts_stops = encoder.by_model and not any(set(_STOPS) & set(t.content) for t in added)

    def _after_spaces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, each after a space, and how many each has."""
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(0, int)]
        for at in range(0, len(pieces), PIECES_TOGETHER):
            texts = pieces.slice(at, PIECES_TOGETHER).to_numpy(zero_copy_only=False).tolist()
            found = np.array(self.whole([" " + " ".join(texts)])[0], "<u4")
            starts = np.flatnonzero(self.opens[found])
            n = np.diff(starts, append=len(found))
            if len(starts) != len(texts):
                apart = self.whole([" " + t for t in texts])
                found, n = np.array([*chain.from_iterable(apart)], "<u4"), np.array([*map(len, apart)])
            ids.append(found)
            sizes.append(n)
        return np.concatenate(ids), np.concatenate(sizes)

    def _encoded(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_after_spaces``, with words and the stops behind them encoded apart."""
        if not self.parts_stops:
            return self._after_spaces(pieces)
        parts = pc.extract_regex(pieces, _STOPPED)
        words = pc.coalesce(pc.struct_field(parts, "word"), pieces).dictionary_encode()
        stops = pc.struct_field(parts, "stops").fill_null("").dictionary_encode()
        ids, sizes = self._after_spaces(words.dictionary)
        ends = self.whole(stops.dictionary.to_pylist())
        ids = np.concatenate([ids, np.array([*chain.from_iterable(ends)], "<u4")])
        sizes = np.concatenate([sizes, np.array([*map(len, ends)], int)])
        codes = np.stack([words.indices.to_numpy(), stops.indices.to_numpy() + len(words.dictionary)], 1)
        return _picked(ids, np.cumsum(sizes) - sizes, sizes, codes.ravel()), sizes[codes].sum(1)

    def __call__(self, texts: Sequence[str]) -> list[bytes]:
        # Where white space follows a space, that space belongs to a longer run and is no cut.
        uneven = [i for i, t in enumerate(texts) if _OTHER_SPACE.search(t)]
        even = sorted(set(range(len(texts))).difference(uneven))
        cut = pc.split_pattern(pa.array([texts[i] for i in even], pa.large_string()), " ")
        others = [_WORD_START_SPACE.split(texts[i]) for i in uneven]
        bounds = np.cumsum([0, *np.diff(cut.offsets.to_numpy()), *map(len, others)])
        pieces = cut.flatten()
        del cut  # this and what follows is as large as the texts
        if others:
            pieces = pa.concat_arrays([pieces, pa.array(chain.from_iterable(others), pa.large_string())])

        follows = np.ones(len(pieces), bool)
        follows[bounds[:-1]] = False  # the first piece of a text follows no space
        firsts = self.whole(pieces.filter(pa.array(~follows)).to_pylist())
        pieces = pieces.filter(pa.array(follows))
        coded = pieces.dictionary_encode()
        bounds -= np.arange(len(bounds))
        codes, distinct = coded.indices.to_numpy(), coded.dictionary
        del pieces, coded
        ids, sizes = self._encoded(distinct)
        starts = np.cumsum(sizes) - sizes

        out = [b""] * len(texts)
        for k, i in enumerate(chain(even, uneven)):
            out[i] = pack_ids(firsts[k]) + _picked(ids, starts, sizes, codes[bounds[k] : bounds[k + 1]]).tobytes()
        return out


def id_encoder(tokenizer_json: str) -> Callable[[Sequence[str]], list[bytes]]:
    """This worker's function from texts to their packed ids."""

    def build():
        encoder = PieceEncoder(tokenizer_json, pack_ids)
        return JointEncoder(encoder) if encoder.keeps_space else lambda texts: [b"".join(parts) for parts in encoder(texts)]

    return worker_memo("ids", hash(tokenizer_json), build)


SLICE = 256
"""Texts encoded together."""


def text_slices(batch, size: int = SLICE):
    """(ids column, texts with null as empty) for successive slices of an Arrow batch of (id, text)."""
    for at in range(0, batch.num_rows, size):
        part = batch.slice(at, size)
        yield part.column(0), [t or "" for t in part.column(1).to_pylist()]


TOGETHER_BYTES = 8 << 20
"""Most bytes of text encoded together where that saves work, but for a single longer text."""


def sized_slices(batch, most: int = TOGETHER_BYTES):
    """Like ``text_slices``, with as many texts to a slice as ``most`` bytes hold."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        size = max(1, int(np.searchsorted(ends, before + most, "right")) - at)
        yield from text_slices(batch.slice(at, size), size)
        at += size
