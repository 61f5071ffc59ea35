"""Scoring documents for quality with logistic regression on hashed word n-grams.

Words enter twice: as they are (lower-cased), and by shape, where runs of
letters or digits shrink to one character, so ``Price:`` and ``Total:`` are
alike.  A word that repeats the one before has a shape of its own.  Runs of one to
three are hashed to a fixed number of weights.  A document's score is the mean
weight of its n-grams, so scoring is a sparse dot product with no shuffle.

The weights are learned with follow-the-regularised-leader updates
(McMahan et al. 2013): one pass after the other over a bounded sample of
labelled documents, in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from scrapelake.llm.labels import MOST_ROWS, labelled_sample
from scrapelake.llm.words import SPACE, SPACE_LOWER_CODES, Words, byte_codes, hash_words, mix, row_slices, text_bytes, windows, with_text_columns

SCORE_FIELD = StructField("score", DoubleType())
WEIGHT_BITS = 18
PASSES = 4
# Step size, its offset, and the two regularisers of the updates.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
# Shares of n-grams are small numbers; this brings a document's features to the size that the updates expect.
SCALE = 10.0


def _shape_classes() -> np.ndarray:
    """One byte for all small letters, one for capitals, one for digits; others stand for themselves."""
    classes = np.arange(256, dtype=np.uint8)
    classes[97:123] = classes[128:] = ord("a")
    classes[65:91] = ord("A")
    classes[48:58] = ord("0")
    return classes


_CLASSES = _shape_classes()
_SPACES = np.isin(np.arange(256), np.frombuffer(SPACE, np.uint8))
_SHAPE_CODES = byte_codes(SPACE, lower=False)
_REPEATED = np.uint64(1)


def _shapes(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words with runs of equal classes shrunk to one byte."""
    classes = _CLASSES[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (classes[1:] != classes[:-1]) | _SPACES[data[1:]]
    kept[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    moved = np.concatenate([[0], np.cumsum(kept)])
    return hash_words(classes[kept], moved[offsets], _SHAPE_CODES)


def ngram_places(column: pa.Array, bits: int = WEIGHT_BITS) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each n-gram of some texts is hashed to, and the row of each."""
    data, offsets = text_bytes(column)
    words, shapes = hash_words(data, offsets, SPACE_LOWER_CODES), _shapes(data, offsets)
    row = words.row_of_word()
    again = np.zeros(len(row), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    shapes.hashes[again] = _REPEATED
    hashes, rows = [], []
    for salt, (found, size) in enumerate([(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]):
        runs, first = windows(found, size)
        hashes.append(mix(runs, salt))
        rows.append(row[first])
    return (np.concatenate(hashes) >> np.uint64(64 - bits)).astype(np.int64), np.concatenate(rows)


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the weights it uses and by how much each counts."""
    places, rows = ngram_places(column)
    used, counts = np.unique((rows << WEIGHT_BITS) | places, return_counts=True)
    bounds = np.searchsorted(used >> WEIGHT_BITS, np.arange(len(column) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield used[a:b] & ((1 << WEIGHT_BITS) - 1), SCALE * counts[a:b] / max(1, counts[a:b].sum())


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray, float]], passes: int = PASSES) -> np.ndarray:
    """Follow-the-regularised-leader over the examples in order; the last weight is the intercept."""
    size = (1 << WEIGHT_BITS) + 1
    lead, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares[at])) / ALPHA + L2))

    for _ in range(passes):
        for used, values, label in examples:
            at, values = np.append(used, size - 1), np.append(values, 1.0)
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label) * values
            grown = squares[at] + slope**2
            lead[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] = grown
    return weights(np.arange(size)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id", most_rows: int = MOST_ROWS) -> np.ndarray:
    """Weights learned from at most ``most_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, label, text, doc_id, most_rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for part in row_slices(batch, 0):
                examples += [(u, v, y) for (u, v), y in zip(_features(part.column(0)), part.column(1).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([fit_weights(examples).tobytes()], pa.binary())], names=["weights"])

    rows = sample.coalesce(1).sortWithinPartitions("place", "text").select("text", "label")
    found = rows.mapInArrow(learn, StructType([StructField("weights", BinaryType())])).collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros((1 << WEIGHT_BITS) + 1, np.float32)


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for some texts; one without words gets the intercept's."""
    places, rows = ngram_places(column)
    total = np.bincount(rows, weights[places], minlength=len(column))
    count = np.bincount(rows, minlength=len(column))
    return 1 / (1 + np.exp(-np.clip(weights[-1] + SCALE * total / np.maximum(count, 1), -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is good; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return with_text_columns(docs, [SCORE_FIELD], lambda column: [pa.array(score_texts(column, shared.value), pa.float64())], text, keep)
