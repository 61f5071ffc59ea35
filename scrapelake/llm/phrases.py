"""Phrases whose words stand together far more often than their frequencies explain, per language.

Occurrences of phrases are kept as written relations, sorted by place, one row
per document.  A relation of longer phrases comes from merging one with itself
at adjacent places: where a phrase begins right after another, both overlap in
all but two words and make one that is a word longer.  Each length is counted in
groups, and only occurrences of frequent phrases stay for the next, since no
longer phrase is more frequent than its parts.

That reduction uses a table of bits of fixed size, which lets some rare phrases
through.  They cost time only, as every count is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.llm.words import PIECE_BYTES, byte_codes, hash_words, list_column, mix, row_slices, text_bytes
from scrapelake.workspace import materialize

PIECE_ENDS = b".,;:!?\n\v\f\r"
_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
_CODES = byte_codes(b" \t" + PIECE_ENDS, lower=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bits of the table of frequent phrases (8 MB), and occurrences that a task counts at a time.
TABLE_BITS = 1 << 26
COUNTED_AT_ONCE = 1 << 20

RELATION = "share long, steps array<int>, phrases array<long>"


def _texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    named = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    return named.withColumn("lang_key", F.xxhash64("lang"))


def _split(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of some texts: ids, which differ by language, rows, first bytes, and steps from the word before.

    A step is 1 within a piece of text and more across its ends.
    """
    data, offsets = text_bytes(part.column(0))
    words = hash_words(data, offsets, _CODES)
    rows = words.row_of_word()
    ids = mix(words.hashes ^ part.column("lang_key").to_numpy().view(np.uint64)[rows], salt=5)
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(_ENDS_PIECE[data])])[words.starts] + rows
    return ids, rows, words.starts, 1 + np.diff(ends, prepend=-1)


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Distinct ids, their counts and a share of the texts that has each, ``COUNTED_AT_ONCE`` ids or a few more at a time."""

    def counts() -> pa.RecordBatch:
        ids, shares = (np.concatenate(column) for column in zip(*parts, strict=True))
        distinct, first, times = np.unique(ids, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(times), pa.array(shares[first])], names=["id", "a", "share"])

    parts, waiting = [], 0
    for ids, shares in found:
        parts.append((ids, shares))
        waiting += len(ids)
        if waiting >= COUNTED_AT_ONCE:
            yield counts()
            parts, waiting = [], 0
    if waiting:
        yield counts()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("id").agg(F.sum("a").alias("a"), F.min("share").alias("share"))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each language has each word: ``id``, ``a``, ``share``; ids differ by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = (_split(part)[0] for batch in batches for part in row_slices(batch, 0))
        yield from _counted((ids, np.zeros(len(ids), np.int64)) for ids in words)

    return _sum_counts(texts.select("text", "lang_key").mapInArrow(run, "id long, a long, share long"))


class FrequentTable:
    """A broadcast table of bits that says of every frequent phrase, and of few others, that it is frequent."""

    def __init__(self, frequent: DataFrame):
        place = F.pmod("id", F.lit(TABLE_BITS))
        words = frequent.select(F.shiftright(place, 6).alias("at"), F.expr(f"shiftleft(1L, cast(pmod(id, {TABLE_BITS}) % 64 as int))").alias("bit"))
        found = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        table = np.zeros(TABLE_BITS // 64, np.int64)
        table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        self.shared = frequent.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def has(self, ids: np.ndarray) -> np.ndarray:
        table = self.shared.value
        place = ids & np.uint64(64 * len(table) - 1)
        return (table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _relation(ids: np.ndarray, rows: np.ndarray, places: np.ndarray, shares: pa.Array) -> pa.RecordBatch:
    counts = np.bincount(rows, minlength=len(shares))
    steps = np.diff(places, prepend=places[:1] - 2)
    return pa.RecordBatch.from_arrays([shares, list_column(steps.astype(np.int32), counts, pa.int32()), list_column(ids.view(np.int64), counts, pa.int64())], names=["share", "steps", "phrases"])


def spell_words(texts: DataFrame, frequent: FrequentTable) -> DataFrame:
    """The frequent words of each language: ``id``, ``lang``, ``word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                ids, rows, starts, _ = _split(part)
                kept = np.flatnonzero(frequent.has(ids))
                ids, first = np.unique(ids[kept], return_index=True)
                rows, starts = rows[kept[first]], starts[kept[first]]
                data, offsets = text_bytes(part.column(0))
                stops = np.append(np.flatnonzero(_CODES[data] == 0), len(data))
                ends = np.minimum(stops[np.searchsorted(stops, starts)], offsets[rows + 1])
                raw = _LOWER[data].tobytes()
                words = pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary())
                columns = [pa.array(ids.view(np.int64)), part.column("lang").take(pa.array(rows)), words.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "word"])

    return texts.mapInArrow(run, "id long, lang string, word string").distinct()


def locate_words(texts: DataFrame, frequent: FrequentTable) -> DataFrame:
    """Where frequent words stand: per text, their ids in order, and each one's distance from the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                ids, rows, _, steps = _split(part)
                kept = frequent.has(ids)
                yield _relation(ids[kept], rows[kept], np.cumsum(steps)[kept], part.column("share"))

    share = F.xxhash64(F.spark_partition_id()).alias("share")
    return texts.select("text", "lang_key", share).mapInArrow(run, RELATION)


@dataclass
class Longer:
    """Occurrences of phrases that are a word longer than those located: ids, those of the first and last words, row and place."""

    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    shares: pa.Array

    def share(self) -> np.ndarray:
        return self.shares.to_numpy()[self.rows]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[Longer]:
    """Merge a relation with itself at adjacent places, about ``COUNTED_AT_ONCE`` occurrences at a time."""
    for batch in batches:
        sizes = np.cumsum(batch.column("phrases").value_lengths().to_numpy())
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(sizes, done + COUNTED_AT_ONCE, side="right")))
            part = batch.slice(at, upto - at)
            steps, ids = (part.column(name).flatten().to_numpy() for name in ("steps", "phrases"))
            ids = ids.view(np.uint64)
            rows = np.repeat(np.arange(part.num_rows), part.column("phrases").value_lengths().to_numpy())
            first = np.flatnonzero(steps[1:] == 1)
            left, right = ids[first], ids[first + 1]
            places = np.cumsum(steps, dtype=np.int64)
            yield Longer(mix(left ^ mix(right, salt=1), salt=2), left, right, rows[first], places[first], part.column("share"))
            at = upto


def count_longer(relation: DataFrame) -> DataFrame:
    """How often each phrase occurs that is a word longer than those located: ``id``, ``a``, ``share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted((found.ids, found.share()) for found in _merged(batches))

    return _sum_counts(relation.mapInArrow(run, "id long, a long, share long"))


def parts_of_longer(relation: DataFrame, counts: DataFrame) -> DataFrame:
    """What counted phrases consist of: ``id``, ``left``, ``right``; only the share of texts named with a phrase tells."""
    wanted = FrequentTable(counts.select(F.col("id").bitwiseXOR(F.col("share")).alias("id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _merged(batches):
            kept = np.flatnonzero(wanted.has(found.ids ^ found.share().view(np.uint64)))
            _, first = np.unique(found.ids[kept], return_index=True)
            columns = [pa.array(c[kept[first]].view(np.int64)) for c in (found.ids, found.left, found.right)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "left", "right"])

    return relation.mapInArrow(run, "id long, left long, right long").distinct()


def locate_longer(relation: DataFrame, frequent: FrequentTable) -> DataFrame:
    """Where frequent phrases stand that are a word longer than those located."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _merged(batches):
            kept = frequent.has(found.ids)
            yield _relation(found.ids[kept], found.rows[kept], found.places[kept], found.shares)

    return relation.mapInArrow(run, RELATION)


def _described(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add to frequent phrases their text, and how often their first and last words occur, by number of words."""
    left = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("head"), F.array_append("heads", F.col("a")).alias("heads"))
    right = shorter.select(F.col("id").alias("right"), "last", F.array_append("tails", F.col("a")).alias("tails"))
    found = counts.join(left, "left").join(right, "right")
    return found.select("id", "left", "right", "lang", F.concat_ws(" ", "head", "last").alias("phrase"), "last", "heads", "tails", "a")


def _weakest_cut(n_words: int) -> Column:
    """The cut with the lowest score: 1000 * a * n / (l * r), rounded down, with exact whole numbers."""

    def exact(name: str) -> str:
        return f"cast({name} as decimal(38, 0))"

    def cut(k: int) -> str:
        l, r = f"heads[{k - 1}]", f"tails[{n_words - k - 1}]"
        score = f"(1000 * {exact('a')} * {exact('n')}) div ({exact(l)} * {exact(r)})"
        return f"named_struct('score', {score}, 'k', {k}, 'l', {l}, 'r', {r})"

    return F.array_min(F.array(*(F.expr(cut(k)) for k in range(1, n_words))))


def _first_per_language(phrases: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language with their rank; each share of them is cut down before they meet."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    shares = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for by in (["lang", F.pmod("id", F.lit(shares))], ["lang"]):
        phrases = phrases.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    return phrases


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, most_words: int = 5, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are read without ASCII capitals and end a piece at ``PIECE_ENDS``;
    phrases are 2 to ``most_words`` words within a piece, divided by spaces or
    tabs, that occur ``a`` times, ``min_count`` at least.  A phrase's score
    compares ``a`` with what its two parts, which occur ``l`` and ``r`` times among
    ``n`` words, would make by chance; of all ways to part it the lowest score
    counts, then the shortest first part.  Phrases that never occur outside a
    longer one are left out.  Ties go to the more frequent phrase, then by text.

    A null language counts as ``und`` and a null text as empty.  Every row
    counts, repeated ones too.  Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    texts = _texts(docs, text, lang)
    size = F.regexp_count("text", F.lit("[^ \\t.,;:!?\\n-\\r]+"))
    total = materialize(spark, texts.groupBy("lang").agg(F.sum(size).alias("n")), "language-sizes")
    counts = materialize(spark, count_words(texts).where(F.col("a") >= min_count), "frequent-words")
    frequent = FrequentTable(counts)
    nothing = F.array().cast("array<long>")
    words = counts.join(spell_words(texts, frequent), "id")
    words = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), nothing.alias("heads"), nothing.alias("tails"), "a")
    shorter = materialize(spark, words, "frequent-phrases")
    relation = materialize(spark, locate_words(texts, frequent), "word-places")
    lengths = []
    for n_words in range(2, most_words + 1):
        counts = materialize(spark, count_longer(relation).where(F.col("a") >= min_count), "phrase-counts")
        named = counts.join(parts_of_longer(relation, counts), "id")
        shorter = materialize(spark, _described(named, shorter), "frequent-phrases")
        lengths.append(shorter)
        if n_words < most_words:
            relation = materialize(spark, locate_longer(relation, FrequentTable(counts)), "phrase-places")
    scored = []
    for n_words, phrases in enumerate(lengths, start=2):
        if n_words < most_words:
            parts = lengths[n_words - 1].select(F.explode(F.array("left", "right")).alias("id"), "a")
            phrases = phrases.join(parts, ["id", "a"], "left_anti")
        scored.append(phrases.join(total, "lang").withColumn("cut", _weakest_cut(n_words)).select("id", "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = _first_per_language(reduce(DataFrame.union, scored), top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
