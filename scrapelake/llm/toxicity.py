"""Scoring documents for toxicity with gradient-boosted trees over dense features.

The lexicon is learned: words and word beginnings that labelled toxic
documents have far more often than others.  Words are folded first (case,
accents of capitals, digits that stand for letters, punctuation inside), so
``1D!I.O-T`` counts as ``idiot``.  Fitting needs a bounded sample of labelled
documents; scoring reads each text once, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from scrapelake.llm.labels import MOST_ROWS, labelled_sample
from scrapelake.llm.trees import CalibratedTrees, fit_calibrated
from scrapelake.llm.words import SPACE, Words, byte_codes, hash_words, list_column, row_slices, text_bytes, with_text_columns

SCORE_FIELD = StructField("score", DoubleType())
# Lengths in bytes of the word beginnings that can enter the lexicon, besides whole words.
PREFIXES = (5, 6, 7, 8, 10)
# An entry is in at least so many toxic documents, and its share there is e**LEAST_ODDS times that elsewhere.
LEAST_DOCUMENTS, LEAST_ODDS = 5, 2.0
FOLDS = 5
NEAR_WORDS = 5

SECOND_PERSON = (
    "you your yours yourself youre u ur "
    "du dich dir dein deine deiner euch euer ihr ihnen "
    "tu te toi ton ta tes vous votre vos "
    "ti usted ustedes vosotros os vuestro"
)
# Signs that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
for _sign, _letter in LOOKALIKES.items():
    _FOLDED[ord(_sign)] = ord(_letter)
_CAPITAL, _DIGIT = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")
_SPACES = _table(SPACE.decode())
_LETTER = _CAPITAL | _table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_MARK = ~_LETTER & ~_DIGIT & ~_SPACES
_SHOUT = _table("!?")
# Punctuation is dropped from folded words, unless it stands for a letter.
_DROPPED = _MARK & ~_table("".join(LOOKALIKES))
_CODES = byte_codes(SPACE, lower=False)


def _fold(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words in small letters, with lookalikes as letters and without punctuation."""
    folded = _FOLDED[data]
    # Capitals with accents, such as É, come 32 before their small letters.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    folded[accented] += 32
    kept = ~_DROPPED[data]
    moved = np.concatenate([[0], np.cumsum(kept)])
    return hash_words(folded[kept], moved[offsets], _CODES, PREFIXES)


def _hash_list(words: str) -> np.ndarray:
    return np.sort(_fold(*text_bytes(pa.array([words]))).hashes)


_SECOND_PERSON = _hash_list(SECOND_PERSON)


@dataclass
class Lexicon:
    """Sorted hashes of words and word beginnings, and the log-odds of each."""

    hashes: np.ndarray
    odds: np.ndarray

    def __post_init__(self) -> None:
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        """The log-odds of each hash, 0 for those not listed."""
        found = np.zeros(len(hashes))
        maybe = np.flatnonzero(self.filter[(hashes >> np.uint64(44)).astype(np.int64)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            found[maybe] = np.where(self.hashes[place] == hashes[maybe], self.odds[place], 0.0)
        return found


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def text_features(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Dense features of some texts, a row each; all 0 for a text without words."""
    data, offsets = text_bytes(column)
    words = _fold(data, offsets)
    weight = lexicon.weights(words.hashes)
    for hashes in words.prefixes:
        np.maximum(weight, lexicon.weights(hashes), out=weight)
    hits = weight > 0
    count = np.maximum(words.counts, 1)
    row = words.row_of_word()
    strongest = np.zeros(len(column))
    np.maximum.at(strongest, row[hits], weight[hits])

    place = np.minimum(np.searchsorted(_SECOND_PERSON, words.hashes), len(_SECOND_PERSON) - 1)
    address = _SECOND_PERSON[place] == words.hashes
    before = np.concatenate([[0], np.cumsum(address)])
    at = np.flatnonzero(hits)
    low = np.maximum(at - NEAR_WORDS, words.rows[row[at]])
    high = np.minimum(at + NEAR_WORDS + 1, words.rows[row[at] + 1])
    addressed = np.bincount(row[at], before[high] > before[low], minlength=len(column))

    # A disguised word has a digit or sign right between two letters.
    letter = _LETTER[data]
    inner = np.zeros(len(data), bool)
    inner[1:-1] = letter[:-2] & letter[2:] & (_DIGIT[data] | _MARK[data])[1:-1]
    letters = np.maximum(_sums(letter, offsets), 1)
    n_hits = _sums(hits, words.rows)
    return np.stack(
        [
            n_hits / count,
            n_hits,
            _sums(weight, words.rows) / count,
            strongest,
            addressed / count,
            _sums(address, words.rows) / count,
            _sums(_CAPITAL[data], offsets) / letters,
            _sums(_SHOUT[data], offsets) / count,
            _sums(_MARK[data], offsets) / count,
            _sums(inner, offsets) / count,
            np.log1p(words.counts),
        ],
        axis=1,
    )


def _count_entries(sample: DataFrame, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and word beginnings, and in how many documents of each fold they are.

    ``wanted`` lists the only hashes to count; without it, those in fewer than
    ``LEAST_DOCUMENTS`` documents are left out.
    """
    schema = StructType([StructField(n, LongType()) for n in ("hash", "fold", "documents")])
    shared = None if wanted is None else sample.sparkSession.sparkContext.broadcast(Lexicon(np.sort(wanted), np.ones(len(wanted))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                words = _fold(*text_bytes(part.column(0)))
                rows = np.tile(words.row_of_word(), 1 + len(PREFIXES))
                hashes = np.concatenate([words.hashes, *words.prefixes])
                if shared is not None:
                    chosen = shared.value.weights(hashes) > 0
                    hashes, rows = hashes[chosen], rows[chosen]
                folds = np.array(part.column(1), np.int64) % FOLDS
                once = np.unique(np.rec.fromarrays([hashes, rows], names="hash,row"))
                keys, documents = np.unique(np.rec.fromarrays([once.hash, folds[once.row]], names="hash,fold"), return_counts=True)
                columns = [pa.array(np.ascontiguousarray(c).astype(np.int64)) for c in (keys.hash.view(np.int64), keys.fold, documents)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    by_fold = [F.sum(F.when(F.col("fold") == k, F.col("documents")).otherwise(0)).alias(f"fold{k}") for k in range(FOLDS)]
    counted = sample.select("text", "place").mapInArrow(count, schema).groupBy("hash").agg(F.sum("documents").alias("total"), *by_fold)
    found = (counted if wanted is not None else counted.where(F.col("total") >= LEAST_DOCUMENTS)).orderBy("hash").toArrow()
    hashes = np.array(found["hash"], np.int64).view(np.uint64)
    return hashes, np.stack([np.array(found[f"fold{k}"], np.int64) for k in range(FOLDS)], axis=1)


def _fit_lexicons(sample: DataFrame) -> list[Lexicon]:
    """A lexicon learned without each fold, then one learned from all."""
    hashes, toxic = _count_entries(sample.where("label > 0"))
    found, counts = _count_entries(sample.where("label <= 0"), hashes)
    order = np.argsort(hashes)
    hashes, toxic, other = hashes[order], toxic[order], np.zeros_like(toxic)
    other[np.searchsorted(hashes, found)] = counts
    sizes = np.zeros((2, FOLDS))
    for label, fold, count in sample.groupBy(F.col("label") > 0, F.col("place") % FOLDS).count().collect():
        sizes[int(label), fold] = count
    lexicons = []
    for fold in range(FOLDS + 1):
        used = np.arange(FOLDS) != fold
        ones, zeros = toxic[:, used].sum(axis=1), other[:, used].sum(axis=1)
        odds = np.log((ones + 0.5) / (sizes[1, used].sum() + 1)) - np.log((zeros + 0.5) / (sizes[0, used].sum() + 1))
        chosen = (ones >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS)
        lexicons.append(Lexicon(hashes[chosen], odds[chosen]))
    return lexicons


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        return self.trees.scores(text_features(column, self.lexicon))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", doc_id: str = "doc_id", most_rows: int = MOST_ROWS) -> ToxicityModel:
    """Learn lexicon, trees and calibration from at most ``most_rows`` labelled documents.

    The trees see each document through a lexicon learned without its fold, so
    they don't trust the lexicon more than it deserves.
    """
    sample = labelled_sample(docs, labels, label, text, doc_id, most_rows)
    lexicons = _fit_lexicons(sample)
    shared = sample.sparkSession.sparkContext.broadcast(lexicons)
    schema = StructType([StructField("place", IntegerType()), StructField("label", DoubleType()), StructField("features", ArrayType(DoubleType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                folds = np.array(part.column(1), np.int64) % FOLDS
                for fold in np.unique(folds):
                    rows = part.filter(pa.array(folds == fold))
                    features = text_features(rows.column(0), shared.value[fold])
                    lists = list_column(features.ravel(), np.full(len(features), features.shape[1]), pa.float64())
                    yield pa.RecordBatch.from_arrays([rows.column(1), rows.column(2), lists], names=schema.names)

    found = sample.select("text", "place", "label").mapInArrow(describe, schema).orderBy("place", "label", "features").toArrow()
    width = text_features(pa.array([""]), lexicons[-1]).shape[1]
    features = np.array(found["features"].combine_chunks().flatten(), float).reshape(-1, width)
    return ToxicityModel(lexicons[-1], fit_calibrated(features, np.array(found["label"], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a document is toxic; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, [SCORE_FIELD], lambda column: [pa.array(shared.value.scores(column), pa.float64())], text, keep)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """Documents that score below ``limit``, with the columns they came with."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return score_toxicity(rows, model, keep=["row"]).where(F.col("score") < limit).select("row.*")
