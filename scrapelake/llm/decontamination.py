"""Finding and removing documents that repeat passages of a benchmark word for word.

Training texts are cut into shards (some megabytes of rows in one task), and
each shard gets a suffix array of its words.  Every benchmark suffix that
starts a window is then binary-searched in it, which gives all places where
the window stands.  From there each match is followed along its benchmark item
in both directions, so it ends where the two texts part.

Only suffixes that can match at all enter the array: their first word starts
some window, and no word up to that window's length is foreign to the
benchmark.  That leaves a small share of the positions and loses none.  The
benchmark goes to the tasks in blocks of bounded size; documents never move.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from scrapelake.llm.words import ALPHANUMERIC_CODES, column_words, list_column, row_slices
from scrapelake.workspace import discard, materialize

WINDOW = 13
# Benchmark text per broadcast block; its index takes about ten times as much memory.
BLOCK_BYTES = 8 << 20
# Blocks that a task holds at once; with more, documents are written out in between.
BLOCKS_AT_ONCE = 4
# Suffixes sorted at a time.
SHARD_SUFFIXES = 200_000

MATCH_FIELDS = [
    StructField("n_words", LongType()),
    StructField("n_matched", LongType()),
    StructField("match_starts", ArrayType(IntegerType())),
    StructField("match_lengths", ArrayType(IntegerType())),
    StructField("items", ArrayType(StringType())),
]


@dataclass
class BenchmarkIndex:
    """What a task needs to search one block of the benchmark.

    Words are numbered from 1 in ``vocabulary`` order.  ``keys`` holds the
    distinct windows as big-endian word numbers, padded with zeros to
    ``WINDOW`` words; ``sizes`` their length in words.  The items of window i
    are ``owners[owner_rows[i]:owner_rows[i + 1]]``, indexes into ``items``.
    ``shortest`` gives, per word number, the size of the shortest window that
    starts with the word.

    ``text`` holds the word numbers of all items in a row, four bytes each, and
    ``first`` and ``end`` the item's bounds for each word.  ``suffixes`` lists the
    words at which a full window starts, in the order of the text from there to
    the item's end.  ``longest`` is the length of the longest item.
    """

    vocabulary: np.ndarray
    shortest: np.ndarray
    keys: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    owner_rows: np.ndarray
    items: list
    text: bytes
    first: np.ndarray
    end: np.ndarray
    suffixes: np.ndarray
    longest: int


def _as_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(numbers.astype(">u4")).view(f"S{4 * numbers.shape[1]}").ravel()


def _suffixes(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first ``WINDOW`` word numbers from each start, zeros from its end on."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    return np.where(inside, numbers[np.where(inside, at, 0)], 0)


def _suffix_ranks(numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The rank of each suffix among all, equal ones sharing theirs; a suffix stops at its end."""
    at, ranks, length = np.arange(len(numbers)), numbers, 1
    longest = int((ends - at).max(initial=0))
    while length < longest and ranks.max() < len(ranks):
        # Ranks by the first words, paired with those of the same number of words after them, rank twice as many.
        after = at + length
        rest = np.where(after < ends, ranks[np.minimum(after, len(ranks) - 1)], 0)
        _, ranks = np.unique(ranks * (len(ranks) + 1) + rest, return_inverse=True)
        ranks, length = ranks + 1, 2 * length
    return ranks


def index_benchmark(items: pa.Array, texts: pa.Array) -> BenchmarkIndex:
    """Index the windows of a benchmark's items; one of fewer words than a window is a window itself."""
    words = column_words(texts, ALPHANUMERIC_CODES)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    numbers = numbers + 1
    rows = words.row_of_word()
    size = np.minimum(words.counts, WINDOW)[rows]
    at = np.arange(len(numbers))
    starts = at[at + size <= words.rows[1:][rows]]
    size = size[starts]
    suffixes = _suffixes(numbers, starts, starts + size)
    keys, first, window = np.unique(_as_keys(suffixes), return_index=True, return_inverse=True)
    names, item_of_row = np.unique(np.array(items.fill_null("").to_pylist(), dtype=object), return_inverse=True)
    known = np.array(items.is_valid())[rows[starts]]
    owned = np.unique(np.stack([window[known], item_of_row[rows[starts]][known]], axis=1), axis=0)
    shortest = np.full(len(vocabulary) + 1, np.iinfo(np.int64).max)
    np.minimum.at(shortest, numbers[starts], size)
    end = words.rows[1:][rows]
    full = starts[size == WINDOW]
    return BenchmarkIndex(
        vocabulary,
        shortest,
        keys,
        size[first],
        owned[:, 1],
        np.searchsorted(owned[:, 0], np.arange(len(keys) + 1)),
        list(names),
        numbers.astype(">u4").tobytes(),
        words.rows[:-1][rows],
        end,
        full[np.argsort(_suffix_ranks(numbers, end)[full], kind="stable")],
        int(words.counts.max(initial=0)),
    )


def _numbers(index: BenchmarkIndex, hashes: np.ndarray) -> np.ndarray:
    """The number of each word in the benchmark's vocabulary, 0 for others."""
    short = np.zeros(1 << 16, bool)
    short[(index.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(short[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    numbers = np.zeros(len(hashes), np.int64)
    if len(maybe):
        place = np.minimum(np.searchsorted(index.vocabulary, hashes[maybe]), len(index.vocabulary) - 1)
        numbers[maybe] = np.where(index.vocabulary[place] == hashes[maybe], place + 1, 0)
    return numbers


def search(index: BenchmarkIndex, numbers: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of benchmark windows in a shard, given by its words' numbers: first words, and numbers of the windows."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(numbers) or not len(index.keys):
        return nothing
    row_end = np.repeat(rows[1:], np.diff(rows))
    at = np.arange(len(numbers))
    foreign = np.where(numbers == 0, at, len(numbers))
    known_until = np.minimum(np.minimum.accumulate(foreign[::-1])[::-1], row_end)
    candidates = np.flatnonzero(known_until - at >= index.shortest[numbers])
    places, windows = [], []
    upper = index.keys.copy().view(np.uint8).reshape(len(index.keys), -1)
    upper[np.arange(upper.shape[1]) >= 4 * index.sizes[:, None]] = 0xFF
    upper = upper.view(index.keys.dtype).ravel()
    for k in range(0, len(candidates), SHARD_SUFFIXES):
        starts = candidates[k : k + SHARD_SUFFIXES]
        suffixes = _as_keys(_suffixes(numbers, starts, row_end[starts]))
        order = np.argsort(suffixes, kind="stable")
        array = suffixes[order]
        low = np.searchsorted(array, index.keys, side="left")
        count = np.searchsorted(array, upper, side="right") - low
        found = np.flatnonzero(count)
        count = count[found]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places.append(starts[order[np.repeat(low[found], count) + within]])
        windows.append(np.repeat(found, count))
    return (np.concatenate(places), np.concatenate(windows)) if places else nothing


def _common(a: bytes, b: bytes) -> int:
    """How many words two texts begin with in common."""
    size = min(len(a), len(b)) // 4
    differ = np.frombuffer(a, np.uint32, size) != np.frombuffer(b, np.uint32, size)
    return int(differ.argmax()) if differ.any() else size


def _longest_at(index: BenchmarkIndex, text: bytes, place: int, start: int, end: int) -> tuple[int, int]:
    """Bounds of the longest match from ``place`` on, followed back along the same item; the document has ``start`` to ``end``."""

    def suffix(k: int) -> bytes:
        return index.text[4 * k : 4 * int(index.end[k])]

    # No match is longer than the longest item, so a long document isn't copied for each of its matches.
    rest = text[4 * place : 4 * min(end, place + index.longest)]
    # The benchmark's suffixes next to this one in order have most in common with it.
    k = bisect_left(index.suffixes, rest, key=suffix)
    length, origin = max((_common(suffix(int(o)), rest), int(o)) for o in index.suffixes[max(0, k - 1) : k + 1])
    back = min(place - start, origin - int(index.first[origin]))
    before, known = (np.frombuffer(t, np.uint32, back, 4 * (p - back))[::-1] for t, p in ((text, place), (index.text, origin)))
    differ = before != known
    return place - (int(differ.argmax()) if differ.any() else back), place + length


def longest_matches(index: BenchmarkIndex, numbers: np.ndarray, rows: np.ndarray, places: np.ndarray, windows: np.ndarray) -> set[tuple[int, int]]:
    """Bounds of the matches that cover all windows found, none of which goes on along its item at either end."""
    size = index.sizes[windows]
    # A shorter window is an item as a whole.
    found = set(zip(places[size < WINDOW].tolist(), (places + size)[size < WINDOW].tolist(), strict=True))
    places = np.unique(places[size == WINDOW])
    text = numbers.astype(">u4").tobytes() if len(places) else b""
    k = 0
    while k < len(places):
        place = int(places[k])
        row = int(np.searchsorted(rows, place, side="right")) - 1
        start, end = _longest_at(index, text, place, int(rows[row]), int(rows[row + 1]))
        found.add((start, end))
        # The next match begins with the first window that isn't wholly inside this one.
        k = int(np.searchsorted(places, end - WINDOW + 1))
    return found


def _outermost(matches: set[tuple[int, int]]) -> np.ndarray:
    """The matches that lie in no other one, in order, as rows of start and end."""
    kept, until = [], -1
    for start, end in sorted(matches, key=lambda m: (m[0], -m[1])):
        if end > until:
            kept.append((start, end))
            until = end
    return np.array(kept, np.int64).reshape(-1, 2)


def _owned_items(index: BenchmarkIndex, row: np.ndarray, window: np.ndarray) -> dict[int, set]:
    """The items that own the windows found in each row."""
    found: dict[int, set] = {}
    for r, w in np.unique(np.stack([row, window], axis=1), axis=0).tolist():
        owners = index.owners[index.owner_rows[w] : index.owner_rows[w + 1]]
        found.setdefault(r, set()).update(index.items[o] for o in owners.tolist())
    return found


def match_texts(index: BenchmarkIndex, texts: pa.Array, earlier: list[pa.Array] | None = None) -> list[pa.Array]:
    """Columns of ``MATCH_FIELDS`` for some rows, joined with those that earlier blocks have given."""
    words = column_words(texts, ALPHANUMERIC_CODES)
    numbers = _numbers(index, words.hashes) if len(index.vocabulary) else np.zeros(len(words.hashes), np.int64)
    places, windows = search(index, numbers, words.rows)
    matches = longest_matches(index, numbers, words.rows, places, windows)
    items = _owned_items(index, np.searchsorted(words.rows, places, side="right") - 1, windows) if len(places) else {}
    if earlier:
        _, _, starts, lengths, names = earlier
        for row, (s, n, i) in enumerate(zip(starts.to_pylist(), lengths.to_pylist(), names.to_pylist(), strict=True)):
            at = int(words.rows[row])
            matches.update((at + start, at + start + length) for start, length in zip(s, n, strict=True))
            if i:
                items.setdefault(row, set()).update(i)
    starts, ends = _outermost(matches).T
    row = np.searchsorted(words.rows, starts, side="right") - 1
    per_row = np.bincount(row, minlength=len(texts))
    # Matches are in order at both ends; each adds the words after the one before it.
    added = ends - np.maximum(starts, np.concatenate([[0], ends[:-1]])[: len(ends)])
    matched = np.zeros(len(texts), np.int64)
    np.add.at(matched, row, added)
    return [
        pa.array(words.counts, pa.int64()),
        pa.array(matched, pa.int64()),
        list_column(starts - words.rows[row], per_row, pa.int32()),
        list_column(ends - starts, per_row, pa.int32()),
        pa.array([sorted(items.get(r, ())) for r in range(len(texts))], pa.list_(pa.string())),
    ]


def _match_block(docs: DataFrame, text: str, index: Broadcast, again: bool, keep: list[str]) -> DataFrame:
    new = [f.name for f in MATCH_FIELDS]
    kept = [c for c in keep if c.lower() not in new]
    source = docs.select(F.col(text).alias("text_to_read"), *(new if again else []), *(F.col(f"`{c}`") for c in kept))
    carried = len(source.columns) - len(kept)
    schema = StructType([*source.schema.fields[carried:], *MATCH_FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                found = match_texts(index.value, part.column(0), part.columns[1:carried])
                yield pa.RecordBatch.from_arrays([*part.columns[carried:], *found], names=schema.names)

    return source.mapInArrow(run, schema)


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document its words, its longest verbatim matches with the benchmark, and the items matched.

    ``match_starts`` and ``match_lengths`` count words of the document, where
    words are runs of letters and digits, A-Z lower-cased.  Each match stands
    in one item and goes on along it at neither end; matches may overlap, and
    ``n_matched`` counts every word in them once.  Null and empty
    texts have no words and match nothing; null or empty items match nothing;
    items without an id match, but aren't listed.  Repeated rows give repeated
    results.  An empty benchmark matches nothing.  ``keep`` names the columns
    to carry along, all by default.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    written = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        columns = [pa.concat_arrays(rows[c].chunks) if rows.num_rows else pa.array([], pa.string()) for c in ("item", "text")]
        carried = docs.columns if keep is None or block + 1 < blocks else keep
        docs = _match_block(docs, text, spark.sparkContext.broadcast(index_benchmark(*columns)), block > 0, carried)
        if (block + 1) % BLOCKS_AT_ONCE == 0 and block + 1 < blocks:
            before, docs = written, materialize(spark, docs, "matched-so-far")
            written = docs
            if before is not None:
                discard(before)
    return docs


def matched_words() -> Column:
    """Words of a document inside matches."""
    return F.col("n_matched")


def is_contaminated(one_in: int = 20) -> Column:
    """Whether some word, and at least one in so many, stands in benchmark passages."""
    return (matched_words() > 0) & (one_in * matched_words() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", one_in: int = 20) -> DataFrame:
    """Documents of which less than one word in ``one_in`` stands in the benchmark, with the columns they came with."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return match_benchmark(rows, benchmark, keep=["row"]).where(~is_contaminated(one_in)).select("row.*")
