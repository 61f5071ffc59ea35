"""Quality rules: length and repetition within a document, and lines repeated across a host's documents.

A first pass over the texts counts the hashes of their lines per host, over
distinct documents.  A second pass takes the common lines out of each text
where it is read.  Texts are shuffled only if there are too many common lines to
hold in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scrapelake.llm.words import LINE_CODES, SPACE, SPACE_CODES, SPACE_LOWER_CODES, hash_words, list_column, mix, row_slices, text_bytes, windows, with_text_columns
from scrapelake.operators.joins import DEFAULT_MAX_ROWS, checked_broadcast
from scrapelake.workspace import materialize

SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
# Digits count as equal in lines, so that page numbers and dates don't hide a repeated line.
_LOOSE_CODES = SPACE_LOWER_CODES.copy()
_LOOSE_CODES[48:58] = _LOOSE_CODES[48]

COUNT_FIELDS = [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
LINES_FIELD = StructField("line", ArrayType(LongType()))


def _per_row(chosen: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many marked bytes each row has."""
    total = np.zeros(len(chosen) + 1, np.int64)
    np.cumsum(chosen, out=total[1:])
    return np.diff(total[offsets])


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer(chars, np.uint8)] = True
    return table


_SYMBOL = _members(SYMBOLS)
_WORD_CHAR = ~_members(SPACE + _CONTINUATION)


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether its row has an equal one at all, and whether it has one further up."""
    keys = hashes ^ mix(rows.astype(np.uint64), salt=3)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros((2, len(hashes)), bool)
    twice[order[1:]] = later[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


@dataclass
class Lines:
    """The lines of some texts that have words: hashes as written and normalised, number of words, row and first byte."""

    exact: np.ndarray
    loose: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def hash_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Split texts into lines; normalised hashes ignore case, spacing and digits."""
    lines = hash_words(data, offsets, LINE_CODES)
    loose = hash_words(data, offsets, _LOOSE_CODES)
    first_word = np.searchsorted(loose.starts, lines.starts)
    line_words = np.diff(np.append(first_word, len(loose.starts)))
    filled = line_words > 0
    first_word, line_words = first_word[filled], line_words[filled]
    # A normalised line is the sum of its words' hashes, each mixed with its place in the line.
    place = np.arange(len(loose.hashes)) - np.repeat(first_word, line_words)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(loose.hashes + place.astype(np.uint64)), dtype=np.uint64)])
    hashes = sums[first_word + line_words] - sums[first_word]
    return Lines(lines.hashes[filled], hashes, line_words, lines.row_of_word()[filled], lines.starts[filled])


def count_text(data: np.ndarray, offsets: np.ndarray, lines: Lines) -> list[np.ndarray]:
    """The values of ``COUNT_FIELDS`` for some texts."""
    words = hash_words(data, offsets, SPACE_CODES)
    _, again = _repeated(lines.exact, lines.rows)
    triples, first = windows(words, 3)
    twice, _ = _repeated(triples, words.row_of_word()[first])
    repeated = np.zeros(len(words.hashes), bool)
    for k in range(3):
        repeated[first[twice] + k] = True
    return [
        words.counts,
        _per_row(_WORD_CHAR[data], offsets),
        _per_row(_SYMBOL[data], offsets),
        np.bincount(lines.rows[again], minlength=len(offsets) - 1),
        _per_row(repeated, words.rows),
    ]


def _without(column: pa.Array, data: np.ndarray, offsets: np.ndarray, lines: Lines, out: np.ndarray) -> pa.Array:
    """The texts without the marked lines and their line ends."""
    if not out.any():
        return column.cast(pa.string())
    ends = np.flatnonzero(data == 10)
    number = np.searchsorted(ends, lines.starts[out]) - np.searchsorted(ends, offsets[lines.rows[out]])
    rows, first = np.unique(lines.rows[out], return_index=True)
    texts = column.to_pylist()
    for row, gone in zip(rows.tolist(), np.split(number, first[1:]), strict=True):
        parts = texts[row].split("\n")
        stays = np.ones(len(parts), bool)
        stays[gone] = False
        texts[row] = "\n".join(compress(parts, stays.tolist()))
    return pa.array(texts, pa.string())


def _line_sets(docs: DataFrame, keep: list[str], min_line_words: int) -> DataFrame:
    """A row per document and distinct normalised line of enough words."""

    def find(column: pa.Array) -> list[pa.Array]:
        lines = hash_lines(*text_bytes(column))
        long = lines.words >= min_line_words
        hashes, rows = lines.loose[long], lines.rows[long]
        _, again = _repeated(hashes, rows)
        return [list_column(hashes[~again].view(np.int64), np.bincount(rows[~again], minlength=len(column)), pa.int64())]

    return with_text_columns(docs, [LINES_FIELD], find, keep=keep).select(*keep, F.explode("line").alias("line"))


def remove_common_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    host: str = "source",
    max_documents: int = 5,
    max_share: float = 0.01,
    min_line_words: int = 2,
    most_shared: int = DEFAULT_MAX_ROWS,
) -> DataFrame:
    """The documents without lines that are common on their host: ``doc_id``, ``text``, ``COUNT_FIELDS``, ``common_words``.

    A line is common if more than ``max_documents`` documents of the host and
    more than ``max_share`` of them all have it, ignoring case, spacing and
    digits, and it has at least ``min_line_words`` words.  So a host has no more
    common lines than ``1 / max_share`` of its documents hold on average,
    however large it is.  The host's first document with the line, by id,
    keeps it, so no text vanishes altogether.  The counts are those of the
    whole text; ``common_words`` of its words were taken out.  Null texts stay
    null and have no words, null hosts count as one host, and each row counts
    as a document, also where ids repeat.  Up to ``most_shared`` common lines
    are held in every task; above that, texts are joined with their own.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), F.xxhash64(host).alias("host_key"))
    common = _line_sets(source, ["doc_id", "host_key"], min_line_words).groupBy("host_key", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id"))
    sizes = checked_broadcast(source.groupBy("host_key").agg(F.count("*").alias("host_documents")), "host-sizes")
    common = common.where(F.col("documents") > max_documents).join(sizes, "host_key")
    common = common.where(F.col("documents") > max_share * F.col("host_documents")).select("host_key", "line", F.xxhash64("first_id").alias("first_key"))
    common = materialize(spark, common, "common-lines")
    source = source.withColumn("id_key", F.xxhash64("doc_id"))
    shared = None
    if common.count() <= most_shared:
        found = common.toArrow()
        hosts, hashes, firsts = (found[name].to_numpy() for name in ("host_key", "line", "first_key"))
        keys = hashes.view(np.uint64) ^ mix(hosts.view(np.uint64))
        order = np.argsort(keys)
        shared = spark.sparkContext.broadcast((keys[order], firsts[order]))
        source = source.select("text", "doc_id", "host_key", "id_key")
    else:
        # Rows with one key are equal, and so are their common lines.
        source = source.withColumn("row_key", F.xxhash64("doc_id", "host_key", "text"))
        own = _line_sets(source, ["row_key", "host_key", "id_key"], min_line_words).join(common, ["host_key", "line"])
        own = own.where("id_key != first_key").groupBy("row_key").agg(F.collect_set("line").alias("own_lines"))
        source = source.join(own, "row_key", "left").select("text", "doc_id", "own_lines")

    def is_common(part: pa.RecordBatch, lines: Lines) -> np.ndarray:
        if shared is None:
            own = part.column("own_lines")
            rows = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            own_keys = own.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(rows.astype(np.uint64))
            return np.isin(lines.loose ^ mix(lines.rows.astype(np.uint64)), own_keys)
        keys, firsts = shared.value
        if not len(keys):
            return np.zeros(len(lines.rows), bool)
        hosts, ids = (part.column(name).to_numpy() for name in ("host_key", "id_key"))
        wanted = lines.loose ^ mix(hosts.view(np.uint64))[lines.rows]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return (keys[place] == wanted) & (firsts[place] != ids[lines.rows])

    schema = StructType([source.schema["doc_id"], StructField("text", StringType()), *COUNT_FIELDS, StructField("common_words", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                data, offsets = text_bytes(part.column(0))
                lines = hash_lines(data, offsets)
                out = is_common(part, lines)
                removed = np.zeros(part.num_rows, np.int64)
                np.add.at(removed, lines.rows[out], lines.words[out])
                counts = [pa.array(c, pa.int64()) for c in (*count_text(data, offsets, lines), removed)]
                yield pa.RecordBatch.from_arrays([part.column(1), _without(part.column(0), data, offsets, lines, out), *counts], names=schema.names)

    return source.mapInArrow(run, schema)


def judge_documents(docs: DataFrame, min_left: float = 0.3, min_words: int = 50, max_repeated: float = 0.5, **options) -> DataFrame:
    """Counts, verdict and remaining text of each document: ``doc_id``, ``COUNT_FIELDS``, ``common_words``, ``base_failed``, ``kept``, ``text``.

    Common lines are taken out by ``remove_common_lines``, which gets the
    other options.  A document is rejected if it has fewer than ``min_words``
    words, before or after that, if more than ``max_repeated`` of them lie in
    repeated three-word runs, or if less than ``min_left`` of them are left.
    """
    cleaned = remove_common_lines(docs, **options)
    n_left = F.col("n_words") - F.col("common_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    enough = (n_left >= min_words) & (n_left >= min_left * F.col("n_words"))
    counts = [f.name for f in COUNT_FIELDS]
    return cleaned.select("doc_id", *counts, "common_words", failed.alias("base_failed"), (~failed & enough).alias("kept"), "text")
