"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other: each logistic regression sees the words of
a text and the probabilities of the categories before it. In training these are
out-of-fold predictions, so that a later model learns how far to trust them on new texts.

A text is the set of its words, without case and outer punctuation, and of their first four
letters, which join the forms of one word; both are hashed to 2^20 numbers.
Each model uses the ``MOST_WORDS`` words that tell its category apart best.

Training takes at most ``most_rows`` labelled documents, chosen by a hash of their id. A null
label leaves the row out. Null and empty texts have no words and get the base rate. If no text is
labelled, there is nothing to learn, and every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.words import bounded_slices, hash_strings, split_words

WORD_BITS = 20
START_LETTERS = 4
MOST_WORDS = 300
LEAST_DOCUMENTS = 4
FOLDS = 5
MOST_ROWS = 10_000
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def word_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct numbers of the words and word starts of each text."""
    distinct, index, offsets = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pc.utf8_trim(distinct, MARKS)
    starts = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, START_LETTERS), "", "*")
    hashes = np.stack([hash_strings(words), hash_strings(starts)], axis=1)
    numbers = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)[index]
    return [np.unique(numbers[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


@dataclass
class Link:
    """One model of the chain: word numbers, their weights, those of earlier categories, and the bias."""

    category: str
    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def predict(self, has_word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(has_word @ self.weights + earlier @ self.earlier + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.where(x == -np.inf, 0.0, 1 / (1 + np.exp(-np.clip(x, -30, 30))))


def word_matrix(sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """0/1 matrix of which of the sorted ``words`` each set has."""
    out = np.zeros((len(sets), len(words)), np.float32)
    if len(words) and sets:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        flat = np.concatenate(sets)
        place = np.minimum(np.searchsorted(words, flat), len(words) - 1)
        hit = words[place] == flat
        out[row[hit], place[hit]] = 1
    return out


def telling_words(sets: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """The words whose presence depends most on the label, by the chi-squared statistic."""
    flat = np.concatenate(sets)
    total = np.bincount(flat, minlength=1 << WORD_BITS).astype(float)
    positive = np.bincount(flat, np.repeat(label, [len(s) for s in sets]), minlength=1 << WORD_BITS)
    rate = np.clip(label.mean(), 1e-6, 1 - 1e-6)
    usable = np.flatnonzero(total >= LEAST_DOCUMENTS)
    strength = (positive - rate * total)[usable] ** 2 / (total[usable] * rate * (1 - rate))
    return np.sort(usable[np.argsort(-strength, kind="stable")[:MOST_WORDS]]).astype(np.int32)


def fit_link(category: str, sets: list[np.ndarray], earlier: np.ndarray, label: np.ndarray, penalty: float = 1.0) -> Link:
    """A logistic regression with a squared penalty, by Newton's method."""
    words = telling_words(sets, label)
    x = np.concatenate([word_matrix(sets, words), earlier, np.ones((len(sets), 1))], axis=1).astype(float)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(12):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, x.T @ (label - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    n = len(words)
    return Link(category, words, w[:n], w[n:-1], float(w[-1]))


def fit_chain(sets: list[np.ndarray], labels: dict[str, np.ndarray]) -> list[Link]:
    """One link per category, in order, each trained with out-of-fold predictions of those before."""
    fold = np.arange(len(sets)) % FOLDS
    earlier = np.zeros((len(sets), 0))
    chain = []
    for category, label in labels.items():
        chain.append(fit_link(category, sets, earlier, label))
        unseen = np.zeros(len(sets))
        for k in range(FOLDS):
            learn, rest = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(learn) and len(rest):
                link = fit_link(category, [sets[i] for i in learn], earlier[learn], label[learn])
                unseen[rest] = link.predict(word_matrix([sets[i] for i in rest], link.words), earlier[rest])
        earlier = np.concatenate([earlier, unseen[:, None]], axis=1)
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = MOST_ROWS) -> list[Link]:
    """Train a chain for the 0/1 columns ``categories`` of ``labels``, joined to ``docs`` by ``doc_id``."""

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch, "text"):
                sets = pa.array([s.tobytes() for s in word_sets(rows.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), sets], ["doc_id", "words"])

    known = labels.select("doc_id", *categories).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(most_rows)
    rated = {r.doc_id: r for r in chosen.collect()}
    picked = docs.sparkSession.createDataFrame([(i,) for i in rated], "doc_id BIGINT")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(picked), "doc_id", "left_semi")
    found = sorted(rows.mapInArrow(numbers, "doc_id BIGINT, words BINARY").collect())
    if not found:
        return [Link(c, np.zeros(0, np.int32), np.zeros(0), np.zeros(k), -np.inf) for k, c in enumerate(categories)]
    sets = [np.frombuffer(r.words, np.int32) for r in found]
    return fit_chain(sets, {c: np.array([float(rated[r.doc_id][c]) for r in found]) for c in categories})


def classify(docs: DataFrame, chain: list[Link]) -> DataFrame:
    """``doc_id`` and for each category of the chain its probability ``<category>_score``."""
    names = [f"{link.category}_score" for link in chain]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch, "text"):
                sets = word_sets(rows.column("text"))
                scores = np.zeros((len(sets), 0))
                for link in chain:
                    score = link.predict(word_matrix(sets, link.words), scores)
                    scores = np.concatenate([scores, score[:, None]], axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, scores.T)], ["doc_id", *names])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, ", ".join(["doc_id BIGINT", *(f"`{n}` DOUBLE" for n in names)]))
