"""Toxicity scores of whole texts, disguised words included.

Words are first restored by a noisy-channel decoder (``disguise``) whose
character model counts the whole corpus.  The classifier learns from labelled
texts which words, and which families of words with one beginning, hardly ever
stand in clean texts.  A text scores as its most telling word.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyframe.llm.disguise import ORDER, SYMBOLS, character_costs, character_grams, spaced_tokens, words_of
from tallyframe.llm.encoding import text_slices, worker_memo
from tallyframe.llm.links import local_roots
from tallyframe.llm.shingles import shingle_sets, signatures
from tallyframe.llm.textbytes import flat
from tallyframe.session import scratch_dir

TOXIC_TEXTS = 4_000
CLEAN_TEXTS = 8_000
"""Most labelled texts of each kind that the classifier is fitted on."""
BEGINNINGS = (5, 4)
"""Letters that the words of a family share."""
FAMILY = 3
"""Different words that make a family."""
LEAST_SHARE = 0.01
"""Share of the toxic texts that must hold a word for it to be learned."""
PRECISION = 0.8
CACHE_ENTRIES = 1_000_000
"""Tokens whose score a worker remembers, about 150 bytes each."""


def _key(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _names(word: str) -> tuple[str, ...]:
    """The word itself and its families, named by their beginning and a hyphen; empty where the word is too short."""
    return (word, *(word[:n] + "-" if len(word) > n else "" for n in BEGINNINGS))


def _keys(word: str) -> tuple[int, ...]:
    return tuple(_key(name) if name else 0 for name in _names(word))


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: character costs, the weights of telling words and families, and the score of texts without any."""

    costs: np.ndarray
    weights: dict[str, float]
    base: float

    def token_score(self, token: str) -> float:
        """Highest weight of the words in one token."""
        best = self.base
        for word in words_of(token, self.costs):
            for name in _names(word):
                if name in self.weights:
                    best = max(best, self.weights[name])
        return best


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Costs of characters in context, counted over every text; the table's size is fixed by the alphabet."""

    def count(batches):
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                total += character_grams(flat(batch.column(0).slice(at, 256))[0])
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["gram", "n"])

    grams = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[grams.column("gram").to_numpy()] = grams.column("n").to_numpy()
    return character_costs(counts)


class _Evidence:
    """In how many toxic texts each word and family stands; groups of near copies count as one text."""

    def __init__(self, words: list[np.ndarray], group: np.ndarray):
        _, first = np.unique(group, return_index=True)
        words = [words[i] for i in first]
        self.texts = len(words)
        text = np.repeat(np.arange(len(words)), [len(w) for w in words])
        keys = np.concatenate([*words, np.zeros((0, 1 + len(BEGINNINGS)), np.int64)])
        self.least = max(3, LEAST_SHARE * len(words))
        self.keys, self.text = keys, text
        self.candidates = []
        for column in range(keys.shape[1]):
            key = np.unique(keys[:, column])
            seen, _ = self._held(column, key, np.ones(len(keys), bool))
            self.candidates.append(key[(np.bincount(seen, minlength=len(key)) >= self.least) & (key != 0)])
        self.vocabulary = len(np.unique(keys))

    def _held(self, column: int, key: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``key``, text) once for each text that holds a key, families only with several words in these rows."""
        held = np.flatnonzero(rows & np.isin(self.keys[:, column], key))
        at = np.searchsorted(key, self.keys[held, column])
        if column:
            word = np.unique(self.keys[held, 0], return_inverse=True)[1]
            variety = np.bincount(np.unique(at * (len(held) + 1) + word) // (len(held) + 1), minlength=len(key))
            held, at = held[variety[at] >= FAMILY], at[variety[at] >= FAMILY]
        pairs = np.unique(at * (self.texts + 1) + self.text[held])
        return pairs // (self.texts + 1), pairs % (self.texts + 1)

    def weigh(self, clean: dict[int, int], clean_texts: int) -> tuple[dict[int, float], float]:
        """Weights of what hardly ever stands in clean texts, and the share of toxic texts among those without any of it."""
        # So many hits without a clean text come about by chance in one of a hundred vocabularies of this size.
        chance = math.log(100 * max(self.vocabulary, 1)) / -math.log(0.999 * self.texts / max(self.texts + clean_texts, 1) + 1e-9)
        weights: dict[int, float] = {}
        untold = np.ones(self.texts, bool)
        weak = []
        for column, key in enumerate(self.candidates):
            # A family is judged by its words that don't tell by themselves.
            seen, where = self._held(column, key, ~np.isin(self.keys[:, :column], list(weights)).any(axis=1))
            hits = np.bincount(seen, minlength=len(key))
            weight = (hits + 0.1) / (hits + np.array([clean.get(k, 0) for k in key.tolist()], np.int64) + 0.2)
            sure = (weight >= PRECISION) & (hits >= chance)
            weights.update(zip(key[sure].tolist(), weight[sure].tolist(), strict=True))
            untold[where[sure[seen]]] = False
            rest = ((weight >= PRECISION) & ~sure)[seen]
            weak.append((key, weight, seen[rest], where[rest]))
        while True:  # of less certain words, only those that explain texts which nothing else does
            counted = [np.bincount(seen[untold[where]], minlength=len(key)) for key, _, seen, where in weak]
            best = max(range(len(weak)), key=lambda i: counted[i].max(initial=0))
            if counted[best].max(initial=0) < self.least:
                break
            key, weight, seen, where = weak[best]
            at = counted[best].argmax()
            weights[int(key[at])] = float(weight[at])
            untold[where[seen == at]] = False
        return weights, float(min(0.5, (untold.sum() + 0.1) / (untold.sum() + clean_texts + 1)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (id and 0/1 label; null labels are left out) and the texts of ``docs``.

    At most TOXIC_TEXTS and CLEAN_TEXTS labelled rows are used, picked by the
    hash of their id.  Without toxic examples every text scores low.
    """
    costs = character_model(docs, text_col)
    table = docs.sparkSession.sparkContext.broadcast(costs)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(most) for label, most in ((1, TOXIC_TEXTS), (0, CLEAN_TEXTS))]
    examples = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked[0].unionByName(picked[1])), "id")

    def describe(batches):
        costs = table.value
        for batch in batches:
            for labels, texts in text_slices(batch):
                words, spelled = [], []
                for text, label in zip(texts, labels.to_pylist(), strict=True):
                    tokens = {*text.split(), *spaced_tokens(text)}
                    found = set().union(*(words_of(t, costs) for t in tokens))
                    words.append(np.array([_keys(w) for w in found], np.int64).tobytes())
                    spelled.append(" ".join(found) if label else None)
                signature = signatures(*shingle_sets(pa.array(texts, pa.string())), 16)
                yield pa.RecordBatch.from_arrays([labels, pa.array(words, pa.binary()), pa.array([s.tobytes() for s in signature], pa.binary()), pa.array(spelled, pa.string())], ["label", "words", "signature", "spelled"])

    path = scratch_dir(docs.sparkSession, "labelled-words")
    examples.select("label", "text").mapInArrow(describe, "label int, words binary, signature binary, spelled string").write.parquet(path)
    described = docs.sparkSession.read.parquet(path)
    rows = described.where("label = 1").select("words", "signature", "spelled").toArrow()
    words = [np.frombuffer(w, np.int64).reshape(-1, 1 + len(BEGINNINGS)) for w in rows.column("words").to_pylist()]
    bands = np.array([np.frombuffer(s, np.uint64) for s in rows.column("signature").to_pylist()], np.uint64).reshape(-1, 8)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for band in bands.T:  # texts that share two of sixteen MinHash values side by side are taken for near copies
        _, first, same = np.unique(band, return_index=True, return_inverse=True)
        a.append(np.arange(len(band)))
        b.append(first[same])
    evidence = _Evidence(words, local_roots(len(words), np.concatenate(a), np.concatenate(b)))
    wanted = docs.sparkSession.sparkContext.broadcast(np.unique(np.concatenate(evidence.candidates)))

    def count(batches):
        total, texts = np.zeros(len(wanted.value) + 1, np.int64), 0
        for batch in batches:
            for held in batch.column(0).to_pylist():
                total[:-1] += np.isin(wanted.value, np.frombuffer(held, np.int64))
                texts += 1
        found = np.flatnonzero(total)
        keys = pa.array([*wanted.value[found].tolist(), None], pa.int64())  # the null key counts texts
        yield pa.RecordBatch.from_arrays([keys, pa.array([*total[found].tolist(), texts], pa.int64())], ["key", "n"])

    counted = described.where("label = 0").select("words").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    clean = {r.key: r.n for r in counted}
    weights, base = evidence.weigh(clean, clean.pop(None, 0))
    names = {name for text in rows.column("spelled").to_pylist() for word in set(text.split()) for name in _names(word)} - {""}
    return ToxicityModel(costs, {name: weights[key] for name in sorted(names) if (key := _key(name)) in weights}, base)


class _Scores(dict):
    """Scores of tokens, each computed once."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, token: str) -> float:
        self[token] = score = self.model.token_score(token)
        return score


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text between 0 and 1, higher for likelier toxic.

    Null and empty texts get the model's base score.  All other columns and
    repeated rows stay as they are; an older column named ``score_col`` is replaced.
    """
    kept = docs.drop(score_col)
    table = docs.sparkSession.sparkContext.broadcast((model.costs, model.weights, model.base))  # workers may lack this package
    version, place = hashlib.sha256(repr(model.weights).encode() + model.costs.tobytes()).hexdigest(), kept.columns.index(text_col)

    def score(batches):
        scores = worker_memo("toxicity", version, lambda: _Scores(ToxicityModel(*table.value)))
        for batch in batches:
            if len(scores) > CACHE_ENTRIES:
                scores.clear()
            found = []
            for text in batch.column(place).to_pylist():
                tokens = set((text or "").split())
                found.append(max(map(scores.__getitem__, tokens | set(spaced_tokens(text or ""))), default=scores.model.base))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, score_col])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField(score_col, DoubleType())]))
