"""Token counts, files and packing against the tokenizers library, over small made-up texts."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import packing, simple8b, token_counts, token_files
from tallyframe.llm.encoding import PieceEncoder, id_encoder, pack_ids, read_tokenizer, sized_slices
from tallyframe.session import scratch_dir

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [None, "", " ", "a  b", "tab\tand\n\n lines \n", "<|endoftext|> x<|endoftext|>", "É́cole, naïve ÑANDÚ. don't", "a\x1cb  c", "日本語 テスト", "word " * 3000, "word"]


def load(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(100 - i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string").repartition(3)


def ids(name: str) -> dict[int, list[int]]:
    found = Tokenizer.from_str(load(name)).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {100 - i: e.ids for i, e in enumerate(found)}


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    spec = load(name)
    encode, whole = id_encoder(spec), Tokenizer.from_str(spec)
    assert PieceEncoder(spec, len).by_model

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t.,'aBcséß1\x1ć"), st.characters(codec="utf-8"))), max_size=5))
    def check(texts):
        assert encode(texts) == [pack_ids(whole.encode(t, add_special_tokens=False).ids) for t in texts]

    check()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=400))
def test_simple8b_round_trip(values):
    given_values = np.array(values, np.uint64)
    assert (simple8b.decode(*simple8b.encode(given_values)) == given_values).all()


def test_simple8b_packs_small_values_densely():
    assert len(simple8b.encode(np.zeros(1200, np.uint64))[0]) == 10
    assert len(simple8b.encode(np.full(400, 32_000, np.uint64))[0]) == 100


def test_counts(docs):
    want = ids(FILES[0])
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, load(FILES[0]), frequent=2).collect()}
    assert got == {100 - i: (len((t or "").encode()), len(want[100 - i])) for i, t in enumerate(TEXTS)}


def test_files_hold_all_ids_in_order(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_VALUES", 50)
    path = scratch_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path, load(FILES[1]), end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, (i, held) in zip(rows, sorted(ids(FILES[1]).items()), strict=True):
        assert (row.id, row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (i, start, [*held, 2])
        start += len(held) + 1


def lay_out(plan, counts, capacity):
    """Pieces by sequence, after checking that none overlap and every piece is placed once."""
    placed, sequences = defaultdict(list), defaultdict(list)
    for length, first, pieces, sequence, each, offset in plan:
        for i in range(pieces):
            placed[length].append(first + i)
            sequences[sequence + i // each].append((offset + i % each * length, length))
    assert {n: sorted(p) for n, p in placed.items()} == {n: list(range(c)) for n, c in counts.items()}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return sequences


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30), max_size=25))
def test_plans_are_gapless_and_tight(counts):
    sequences = lay_out(packing.plan_sequences(counts, 60), counts, 60)
    total = sum(n * c for n, c in counts.items())
    large = sum(c for n, c in counts.items() if 2 * n > 60)
    assert len(sequences) <= max(large, 0) + 1.5 * total / 60 + 1


def test_known_best_plans():
    assert len(lay_out(packing.plan_sequences({6: 2, 4: 2, 5: 2}, 10), {6: 2, 4: 2, 5: 2}, 10)) == 3
    assert len(lay_out(packing.plan_sequences({7: 3, 3: 3}, 10), {7: 3, 3: 3}, 10)) == 3


def test_packed_documents(docs):
    want = {i: [*held, 0] for i, held in ids(FILES[0]).items()}
    rows = packing.pack_documents(docs.unionByName(docs.where("doc_id = 90")), load(FILES[0]), 0, 512).collect()
    assert sum(r.length for r in rows) == sum(map(len, want.values())) + len(want[90])
    sequences = defaultdict(list)
    for r in rows:
        assert r.length == min(512, len(want[r.doc_id]) - r.start) and r.start == 512 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    assert all(o == sum(n for _, n in sorted(s)[:i]) for s in sequences.values() for i, (o, _) in enumerate(sorted(s)))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = scratch_dir(spark, "test-no-token-files")
    token_files.write_token_files(none, path, load(FILES[1]), end_id=2)
    results = [token_files.read_token_files(spark, path), token_counts.count_tokens(none, load(FILES[0])), packing.pack_documents(none, load(FILES[0]), 0)]
    assert [r.count() for r in results] == [0, 0, 0]


@pytest.mark.parametrize("name", FILES)
def test_ids_do_not_depend_on_what_was_encoded_before(name):
    spec = load(name)
    library = Tokenizer.from_str(spec)
    words = ["TEKNOLOJİ", "TEKNOLOJİ.", "İ", "İ.", "école", "École,", "ĐẠI", "đại.", "x", "X."]
    encoder = PieceEncoder(spec, list)
    for order in (words, words[::-1], [f"{a} {b}" for a in words for b in words]):
        for text in order:
            assert sum(encoder([text])[0], []) == library.encode(text, add_special_tokens=False).ids, text


def test_remembered_pieces_are_looked_up_not_read_through():
    class Unread(dict):
        def __iter__(self):
            raise AssertionError("all pieces were read")

    encoder = PieceEncoder(load("byte_bpe_50k.json"), list)
    encoder.older = Unread({"there": [1], "other": [2], "third": [3]})
    assert encoder(["hello there"])[0][1:] == [[1]]


def test_words_around_a_line_end_are_remembered_apart():
    encoder = PieceEncoder(load("word_bpe_49k.json"), list)
    for text in ("One two.\nThree\n\nfour \n 's", "a\n<|endoftext|>\nb"):
        assert sum(encoder([text])[0], []) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"two.", "three", "four"} <= encoder.cache.keys()


def test_distinct_words_of_many_texts_are_encoded_once_and_together():
    encode = id_encoder(load("byte_bpe_50k.json"))
    whole, given_texts = encode.whole, []
    encode.whole = lambda texts: given_texts.extend(texts) or whole(texts)
    texts = ["One two. three", "Four two, three", "Five  two six!?\n"]
    try:
        found = encode(texts)
    finally:
        encode.whole = whole
    assert found == [pack_ids(ids) for ids in whole(texts)]
    assert sum(t.count("two") for t in given_texts) == 1


def test_slices_hold_texts_up_to_a_size():
    texts = ["é", None, "abc", "long text", "", "d"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["id", "text"]).slice(1)
    assert [(ids.to_pylist(), held) for ids, held in sized_slices(batch, 4)] == [([1, 2], ["", "abc"]), ([3], ["long text"]), ([4, 5], ["", "d"])]
