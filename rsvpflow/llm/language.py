"""Language identification with a small byte-level convolutional network.

Text is cut into windows of 256 bytes. Filters two, three and four bytes wide slide over
a window, each keeps its strongest response (max pooling), and a softmax layer turns the
responses into language probabilities; a document gets the mean over all its windows.
Bytes are folded to 64 codes (letters without case, marks, UTF-8 continuation bytes), so that
a filter's response to a pair of bytes is one row of a table and applying the network
needs no convolution.

The network is trained here, with numpy, on one window of each of at most
``rows_per_language`` labelled documents per language, chosen by a hash of their id.

A text that is null or has no letter gets the language ``und`` and score 0. If no document is
labelled, there is nothing to learn, and all texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rsvpflow.llm.words import bounded_slices

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS, FILTERS, CODES = (2, 3, 4), 8, 64
ROWS_PER_LANGUAGE = 1500


def _byte_codes() -> np.ndarray:
    codes = np.full(256, 30, np.uint8)  # punctuation and control characters
    for letter in range(26):
        codes[[65 + letter, 97 + letter]] = 1 + letter
    codes[48:58] = 27
    codes[[9, 10, 11, 12, 13, 32]] = 28
    codes[[39, 45]] = 29
    codes[128:192] = 31 + np.arange(64) % 32  # upper and lower case differ by 32 here
    codes[192:] = 63
    return codes


BYTE_CODES = _byte_codes()


@dataclass
class LanguageModel:
    """Filter weights by width (offset, code, filter), and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    layer: np.ndarray
    layer_bias: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses to the byte pair at a place, and to the pair two bytes on."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(CODES * CODES, -1)
        first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        second = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], axis=1)
        return first.astype(np.float32), second.astype(np.float32)


def _responses(windows: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Responses (window, place, filter) for windows of byte codes."""
    padded = np.pad(windows, ((0, 0), (0, 3)))
    pairs = padded[:, :-1].astype(np.int32) * CODES + padded[:, 1:]
    out = first[pairs[:, :-2]]
    out[:, :, FILTERS:] += second[pairs[:, 2:]]
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes of all windows of all texts, the last of each filled up with 0, and the text of each window."""
    texts = pc.fill_null(texts, "")
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    counts = -(-np.diff(bounds) // WINDOW_BYTES)
    windows = np.zeros((int(counts.sum()), WINDOW_BYTES), np.uint8)
    flat = windows.reshape(-1)
    for start, end, place in zip(bounds[:-1], bounds[1:], (np.cumsum(counts) - counts) * WINDOW_BYTES):
        flat[place : place + end - start] = BYTE_CODES[data[start:end]]
    return windows, np.repeat(np.arange(len(texts)), counts)


def fit(texts: list[str], labels: list[str], epochs: int = 12, batch: int = 64, seed: int = 7) -> LanguageModel:
    """Train on the first window of each text, by Adam on the cross-entropy."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], [np.zeros((w, CODES, FILTERS)) for w in WIDTHS], *(np.zeros(0) for _ in range(3)))
    target = np.searchsorted(languages, labels)
    windows = np.zeros((len(texts), WINDOW_BYTES), np.uint8)
    for row, text in zip(windows, texts):
        codes = BYTE_CODES[np.frombuffer(text.encode()[:WINDOW_BYTES], np.uint8)]
        row[: len(codes)] = codes
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.3, (w, CODES, FILTERS)) for w in WIDTHS]
    weights += [np.zeros(len(WIDTHS) * FILTERS), random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages)))]
    weights += [np.zeros(len(languages))]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            model = LanguageModel(languages, weights[:3], *weights[3:])
            response = _responses(windows[rows], *model.pair_tables())
            place = response.argmax(axis=1)
            pooled = np.take_along_axis(response, place[:, None, :], axis=1)[:, 0] + model.bias
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ model.layer + model.layer_bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ model.layer.T) * (pooled > 0)
            gradients = [np.zeros_like(w) for w in weights[:3]]
            padded = np.pad(windows[rows], ((0, 0), (0, 3)))
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for offset in range(width):
                    codes = np.take_along_axis(padded, place[:, own] + offset, axis=1)
                    np.add.at(gradients[i][offset], (codes, np.arange(FILTERS)[None, :]), back[:, own])
            gradients += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return LanguageModel(languages, weights[:3], *weights[3:])


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the network to documents with ``text`` and ``lang``; rows missing either are not used."""
    rows = labelled.where("lang IS NOT NULL AND length(text) > 0").withColumn("draw", F.xxhash64("doc_id"))
    place = F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.char_length("text") - WINDOW_BYTES // 2)) + 1
    rows = rows.select("lang", "draw", F.substring("text", place.cast("int"), F.lit(WINDOW_BYTES)).alias("text"))
    # Spark drops all but the first rows of a group before the shuffle if at most 1,000 are wanted.
    groups = -(-rows_per_language // 1000)
    rows = rows.withColumn("group", F.pmod("draw", F.lit(groups)))
    ranked = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang", "group").orderBy("draw", "text")))
    sample = sorted(ranked.where(F.col("n") <= rows_per_language // groups).select("text", "lang").collect())
    return fit([r.text for r in sample], [r.lang for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its probability) of every whole text."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = model.pair_tables()
        languages = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for rows in bounded_slices(batch, "text"):
                if not model.languages:
                    n = rows.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array([UNDETERMINED] * n), pa.array(np.zeros(n))], ["doc_id", "lang_pred", "score"]
                    )
                    continue
                windows, owner = text_windows(rows.column("text"))
                totals = np.zeros((rows.num_rows, len(model.languages)))
                for start in range(0, len(windows), 64):
                    part = slice(start, start + 64)
                    pooled = _responses(windows[part], first, second).max(axis=1)
                    chance = _softmax(np.maximum(pooled + model.bias, 0) @ model.layer + model.layer_bias)
                    np.add.at(totals, owner[part], chance)
                chance = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-12)
                letters = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\pL"), False)
                letters = letters.to_numpy(zero_copy_only=False)
                best = np.where(letters, chance.argmax(axis=1), len(model.languages))
                score = np.where(letters, chance.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(languages[best], pa.string()), pa.array(score)],
                    ["doc_id", "lang_pred", "score"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id BIGINT, lang_pred STRING, score DOUBLE")
