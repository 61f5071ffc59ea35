"""Words that repeat periodically within a text, such as stuck phrases and machine-made lists.

A run is a longest stretch of words in which each equals the one a period
earlier, with at least four periods.  Two copies of it, one period apart,
overlap in at least three periods, so some sequence of that many words recurs
exactly one period later.  Periods are searched in bands that double.  Per band,
the sequences of the shortest overlap that its runs can have are indexed, and
each occurrence is paired with the next one in the same text only: in a run, that
one lies a period away.  Pairs of equal distance extend one stretch as long as
they touch what is covered at that distance, so each stretch is found once.  The
work grows with the words, however often they repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scrapelake.llm.words import SPACE_CODES, Words, hash_words, mix, text_bytes, with_text_columns

# A run has at least this many periods and words.
MIN_PERIODS, MIN_WORDS = 4, 6

RUN_TYPE = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FIELDS = [StructField("n_words", LongType()), StructField("runs", ArrayType(RUN_TYPE)), StructField("collapsed", StringType())]


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of sequences from those of their two parts."""
    return mix(left ^ mix(right, salt=1), salt=2)


def _next_equal(keys: np.ndarray) -> np.ndarray:
    """For each entry, the index of the next equal one, or -1."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    after = np.full(len(keys), -1)
    after[order[same]] = order[same + 1]
    return after


def _stretches(places: np.ndarray, lags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last place of each unbroken stretch of pairs with one distance, and that distance."""
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    # A pair that doesn't touch the furthest place covered at its distance begins a stretch.
    new = np.ones(len(places), bool)
    new[1:] = (lags[1:] != lags[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first, len(places))[1:] - 1
    return places[first], places[last], lags[first]


def find_runs(words: Words) -> np.ndarray:
    """All runs of some texts: columns row, start, length and period, ordered by row, start and period."""
    rows = words.row_of_word()
    row_key = mix(rows.astype(np.uint64), salt=3)
    # powers[j] holds the hashes of 2**j words from each place on; those that would leave the array are missing.
    powers = [words.hashes]
    places = np.arange(len(rows))
    found = [np.zeros((0, 4), np.int64)]
    shortest = 1
    while len(places):
        overlap = max(MIN_WORDS, MIN_PERIODS * shortest) - shortest
        # The overlap is five words for period 1, else three times a power of two: two powers of two.
        head = overlap.bit_length() - 1
        tail = (overlap - (1 << head)).bit_length() - 1
        while len(powers) <= head:
            step = 1 << (len(powers) - 1)
            powers.append(_joined(powers[-1][:-step], powers[-1][step:]))
        places = places[places + overlap <= len(rows)]
        places = places[rows[places] == rows[places + overlap - 1]]
        keys = _joined(powers[head][places], powers[tail][places + (1 << head)]) ^ row_key[places]
        after = _next_equal(keys)
        has_next = after >= 0
        lags = np.where(has_next, places[after] - places, 0)
        seeds = (lags >= shortest) & (lags < 2 * shortest)
        first, last, period = _stretches(places[seeds], lags[seeds])
        length = last - first + overlap + period
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        first, length, period = first[long], length[long], period[long]
        found.append(np.stack([rows[first], first - words.rows[rows[first]], length, period], axis=1))
        # A longer sequence can only recur where a shorter one does.
        recurs = has_next
        recurs[after[has_next]] = True
        places = places[recurs]
        shortest *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _repeats(words: Words, runs: np.ndarray) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    begin = words.rows[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    return np.cumsum(change)[:-1] > 0


def _examine(column: pa.Array) -> list[pa.Array]:
    """The values of ``FIELDS`` for some texts."""
    data, offsets = text_bytes(column)
    words = hash_words(data, offsets, SPACE_CODES)
    runs = find_runs(words)
    kept = (~_repeats(words, runs)).tolist()
    raw = data.tobytes()
    texts = []
    for row in range(len(column)):
        parts = raw[offsets[row] : offsets[row + 1]].split()
        texts.append(b" ".join(compress(parts, kept[words.rows[row] : words.rows[row + 1]])))
    bounds = np.searchsorted(runs[:, 0], np.arange(len(column) + 1)).astype(np.int32)
    parts = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], RUN_TYPE.names)
    return [pa.array(words.counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), parts), pa.array(texts, pa.binary()).cast(pa.string())]


def collapse_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find the periodic runs of every text and leave out their repeats.

    Adds ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start, then period) and ``collapsed``: the text without the words that
    repeat an earlier period of a run, with one space between words.  Words
    stand between ASCII white space and must be equal in every byte; 64-bit
    hashes stand for them.  A null or empty text has no words and no runs and
    collapses to an empty text.  Each row is examined on its own, so repeated
    rows and ids don't matter.  ``keep`` names the columns to carry along, all by
    default; any named like a new one is replaced.
    """
    return with_text_columns(docs, FIELDS, _examine, text=text, keep=keep)
