"""Whole texts as NumPy arrays inside Spark tasks: word splitting and 64-bit word hashes.

Spark hands texts to Python in Arrow batches, whose bytes lie in one buffer.
``hash_words`` finds the words of that buffer and hashes each of them with a
few array operations, so no Python code runs per word.  ``with_text_columns``
runs such a function over the texts of a DataFrame and adds its results as
columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Bytes handled at a time; temporary arrays take about 40 times as much memory.
PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of each 64-bit value; other salts give independent hashes."""
    return _mix(values + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) % 2**64))


def byte_codes(separators: bytes, lower: bool) -> np.ndarray:
    """A random 64-bit code per byte value, 0 for separators."""
    codes = mix(np.arange(256, dtype=np.uint64), salt=77)
    if lower:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


_NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
SPACE = b" \t\n\v\f\r"
SPACE_CODES = byte_codes(SPACE, lower=False)
SPACE_LOWER_CODES = byte_codes(SPACE, lower=True)
LINE_CODES = byte_codes(b"\n", lower=False)
ALPHANUMERIC_CODES = byte_codes(_NOT_ALPHANUMERIC, lower=True)


def word_count(text: str) -> Column:
    """Number of words between ASCII white space, computed in the JVM; null for null."""
    return F.regexp_count(F.col(text), F.lit("[^ \\t-\\r]+"))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_POWER_CACHE: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size = PIECE_BYTES if count <= PIECE_BYTES else count
    if size not in _POWER_CACHE:
        tables = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        if size > PIECE_BYTES:
            return tables
        _POWER_CACHE[size] = tables
    return _POWER_CACHE[size]


@dataclass
class Words:
    """Words of some rows in order: their hashes, and where each row's words begin (one more entry than rows).

    ``starts`` has the offset of each word's first byte, ``prefixes`` a row of
    hashes per prefix length asked for.
    """

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    prefixes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offset of each row's first byte; null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, prefixes: Sequence[int] = ()) -> Words:
    """Split rows into words at bytes whose code is 0 and hash each word over the codes of its bytes.

    For each length in ``prefixes`` the words' first bytes are hashed too;
    shorter words count whole.
    """
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64), np.zeros((len(prefixes), 0), np.uint64))
    inside = codes[data] != 0 if len(data) <= PIECE_BYTES else (codes != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row_starts] = inside[row_starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    hashes = np.empty((1 + len(prefixes), len(starts)), np.uint64)
    done = 0
    while done < len(starts):
        at = starts[done]
        # As many words as end within a piece, one at least, however long.
        upto = max(done + 1, int(np.searchsorted(ends, at + PIECE_BYTES)))
        stop = ends[upto - 1] + 1
        power, inverse = _power_tables(stop - at)
        terms = codes[data[at:stop]] * power[: stop - at]
        sums = np.cumsum(terms, dtype=np.uint64)
        a, b = starts[done:upto] - at, ends[done:upto] - at
        before, scale = sums[a] - terms[a], inverse[a]
        hashes[0, done:upto] = (sums[b] - before) * scale
        for k, length in enumerate(prefixes, start=1):
            hashes[k, done:upto] = (sums[np.minimum(b, a + length - 1)] - before) * scale
        done = upto
    hashes = _mix(hashes)
    return Words(hashes[0], np.searchsorted(starts, offsets), starts, hashes[1:])


def column_words(column: pa.Array, codes: np.ndarray) -> Words:
    """The hashed words of a text column."""
    return hash_words(*text_bytes(column), codes)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each one's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hashes[k : k + n]
    rows = words.row_of_word()
    whole = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return _mix(total[whole]), whole


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column that holds ``counts[i]`` consecutive values in row i."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def row_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 * PIECE_BYTES, most_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most so many rows and text bytes, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        upto = min(upto, at + most_rows)
        yield batch.slice(at, upto - at)
        at = upto


def with_text_columns(
    docs: DataFrame,
    fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from whole texts, some megabytes of rows at a time and without a shuffle.

    ``compute`` gets the text column of some rows and returns an Arrow array
    per field.  ``keep`` names the columns to carry along (all by default);
    one with the name of a new field is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    quoted = [F.col(f"`{c.replace('`', '``')}`") for c in kept]
    source = docs.select(F.col(f"`{text}`").alias("text_to_read"), *quoted)
    schema = StructType([*source.schema.fields[1:], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                columns = [*part.columns[1:], *compute(part.column(0))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
