"""Groups of documents whose word shingles overlap, found exactly and without comparing all pairs.

A document's set is its distinct runs of ``size`` words.  Two sets with
similarity t or more differ in at most d elements, where d follows from their
sizes.  Each set is hashed into a parity sketch: every element flips one bit,
so sketches differ in no more bits than sets differ in elements.  The sketch
is cut into d + r blocks; of a pair that links, r blocks at least are equal.

1. Sets with equal hashes are one node from here on, however many copies.
2. Nodes meet by equal blocks, in a table per size band.  A block's bits are
   sent as a 64-bit hash.  Empty blocks say nothing and are left out, unless a
   set has r or more of them.
3. Each bucket of nodes has a hub.  Every node is first compared with the hub
   it shares most blocks with, which settles most groups with one link a node.
4. In buckets that still hold several components, nodes are compared across
   components by small sketches, in bounded chunks, and then by their sets.
   First each node names its nearest partner of a bucket, which joins most of
   what belongs together; then all pairs that are left get their turn.

Nothing is sampled or capped: every linked pair ends up in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from scrapelake.llm.components import connected_components
from scrapelake.llm.words import SPACE_LOWER_CODES, column_words, list_column, mix, row_slices, windows
from scrapelake.operators.joins import checked_broadcast
from scrapelake.workspace import discard, materialize

# Rows of a bucket that are compared with one another in one go.
CHUNK = 1000
# Keys of blocks are shuffled in so many turns, each with its own share of them.
TURNS = 4
_ROW_BITS = 14
_HASH_BITS = 64 - _ROW_BITS
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_ALL = np.int64(1) << 40


class Bands:
    """Size bands whose sets can link only within a band or with the next, for a similarity of ``percent``.

    ``starts[k]`` is the smallest size in band k, ``blocks[k]`` the number of
    blocks in its table, and ``spare[k]`` how many of them are equal at least
    when two sets link.
    """

    def __init__(self, percent: int) -> None:
        starts = [1]
        while starts[-1] < _ALL:
            starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // percent)))
        self.percent = percent
        self.starts = np.array(starts)
        most = (self.starts[1:] - 1) * (100 - percent) // percent
        empty = most * np.exp(-percent / (100 - percent) * percent / 100)
        self.spare = np.where(most > 0, 1 + np.ceil(empty + 2.5 * np.sqrt(empty)), 0).astype(np.int64)
        self.blocks = np.where(most > 0, most + self.spare, 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, sizes, side="right") - 1


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin; shorter texts are one shingle."""
    words = column_words(column, SPACE_LOWER_CODES)
    hashes, first = windows(words, size)
    rows = words.row_of_word()[first]
    for count in range(1, size):
        short, first = windows(words, count)
        row = words.row_of_word()[first]
        whole = words.counts[row] == count
        hashes, rows = np.concatenate([hashes, mix(short[whole], count)]), np.concatenate([rows, row[whole]])
    keys = np.unique((rows.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(_ROW_BITS)))
    bounds = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & _HASH_MASK, bounds


def _row_totals(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``ufunc`` over the values of each row, 0 for rows without any."""
    result = np.zeros(len(bounds) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        result[filled] = ufunc.reduceat(values, bounds[filled])
    return result


def set_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set; equal sets have equal ones."""
    return mix(_row_totals(np.add, mix(hashes, 5), bounds) ^ _row_totals(np.bitwise_xor, mix(hashes, 6), bounds))


def parity_sketches(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Two to four bits per element, a power of two in all, so that a large sketch folds onto a small one."""
    sizes = np.diff(bounds)
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 32) / 32)).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(words)])
    row = np.repeat(np.arange(len(sizes)), sizes)
    bit = mix(hashes, 7)
    word = starts[row] + ((bit >> np.uint64(6)).astype(np.int64) & (words[row] - 1))
    sketch = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(sketch, word, np.uint64(1) << (bit & np.uint64(63)))
    return [sketch[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]


def block_keys(hashes: np.ndarray, bounds: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the blocks of every set, in the table of its band and of the band below, and the row of each."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    value = mix(hashes, 8)
    keys, rows = [], []
    for below in (0, 1):
        table = np.maximum(bands.of(np.maximum(sizes, 1)) - below, 0)
        usable = (sizes > 0) & (bands.of(np.maximum(sizes, 1)) >= below) & (bands.blocks[table] > 0)
        used = np.flatnonzero(usable[row])
        if not len(used):
            continue
        r, count = row[used], bands.blocks[table]
        # Hashes of a row are sorted, so those of a block stand together.
        block = ((hashes[used] >> np.uint64(_HASH_BITS - 32)) * count[r].astype(np.uint64)) >> np.uint64(32)
        start = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (r[1:] != r[:-1])]))
        place = (table[r[start]].astype(np.uint64) << np.uint64(48)) + block[start]
        keys.append(mix(np.bitwise_xor.reduceat(value[used], start) ^ mix(place, 9)))
        rows.append(r[start])
        filled = np.bincount(r[start], minlength=len(sizes))
        for sparse in np.flatnonzero(usable & (count - filled >= bands.spare[table])):
            empty = np.setdiff1d(np.arange(count[sparse], dtype=np.uint64), block[start][r[start] == sparse])
            keys.append(mix((np.uint64(table[sparse]) << np.uint64(48)) + empty, 10))
            rows.append(np.full(len(empty), sparse))
    return (np.concatenate(keys), np.concatenate(rows)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _map_texts(docs: DataFrame, schema: str, compute) -> DataFrame:
    """Rows made from slices of a DataFrame whose first column is text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                yield pa.RecordBatch.from_arrays(compute(part), names=names)

    names = [field.split()[0] for field in schema.split(", ")]
    return docs.mapInArrow(run, schema)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _buckets(keys: DataFrame) -> DataFrame:
    """Keys that several nodes share, with each of those nodes and the bucket's hub, its smallest node.

    Works on key order in a stream, so a common key takes time but no memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        hub = None

        def shared(rows: np.ndarray, last: bool) -> pa.RecordBatch:
            nonlocal held, hub
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
            rows = rows[:, new]
            first = np.ones(rows.shape[1], bool)
            first[1:] = rows[0, 1:] != rows[0, :-1]
            start = np.flatnonzero(first)
            hubs = rows[1, start]
            if hub is not None and len(start) and hub[0] == rows[0, 0]:
                hubs[0] = hub[1]
            run_of = np.cumsum(first) - 1
            several = np.diff(np.append(start, rows.shape[1])) > 1
            chosen = several[run_of] | (rows[1] != hubs[run_of])
            # The last row waits for the next batch, to see whether its key goes on.
            if not last and rows.shape[1]:
                hub = (rows[0, -1], hubs[-1])
                held = rows[:, -1:]
                chosen[-1] = False
            found = rows[0, chosen], rows[1, chosen], hubs[run_of][chosen]
            return pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["key", "node", "hub"])

        for batch in batches:
            yield shared(np.concatenate([held, np.stack([np.array(batch.column(0)), np.array(batch.column(1))])], axis=1), last=False)
        yield shared(held, last=True)

    ordered = keys.repartition("key").sortWithinPartitions("key", "node")
    return ordered.mapInArrow(run, "key long, node long, hub long")


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits sketch ``a`` differs from each row of ``b``, after folding the larger onto the smaller."""
    width = min(len(a), b.shape[1])
    a = np.bitwise_xor.reduce(a.reshape(-1, width), axis=0)
    b = np.bitwise_xor.reduce(b.reshape(len(b), -1, width), axis=1)
    return np.bitwise_count(a ^ b).sum(axis=1)


def _most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """How many elements two linked sets of these sizes differ in at most; -1 if their sizes forbid a link."""
    return np.where(100 * np.minimum(a, b) >= percent * np.maximum(a, b), (100 - percent) * (a + b) // (100 + percent), -1)


def _close_pairs(rows: pd.DataFrame, percent: int, nearest: bool) -> Iterator[tuple[int, int]]:
    """Pairs of nodes in different components whose sketches allow a link: all, or each node's nearest one."""
    nodes, components, sizes = (rows[c].to_numpy() for c in ("node", "component", "n_shingles"))
    sketches = [np.frombuffer(s, np.uint64) for s in rows["sketch"]]
    widths = np.array([len(s) for s in sketches])
    for width in np.unique(widths):
        same = np.flatnonzero(widths == width)
        stacked = np.stack([sketches[i] for i in same])
        # Linked sets are close in size, so their sketches are equally wide or one twice as wide.
        for i in np.flatnonzero((widths >= width // 2) & (widths <= 2 * width)):
            most = _most_apart(sizes[i], sizes[same], percent)
            maybe = np.flatnonzero((most >= 0) & (components[same] != components[i]) & (nodes[same] > nodes[i]))
            if len(maybe):
                apart = _bits_apart(sketches[i], stacked[maybe])
                near = apart <= most[maybe]
                if nearest:
                    near &= np.arange(len(maybe)) == apart.argmin()
                yield from ((int(nodes[i]), int(nodes[j])) for j in same[maybe[near]])


def _pairs_across(buckets: DataFrame, components: DataFrame, sketches: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of nodes that share a block, lie in different components and have sketches that allow a link.

    With ``nearest`` each node names only its nearest partner of a bucket.
    Large buckets are dealt out in chunks, and each pair of chunks is compared
    by itself, so no task holds more than two of them.
    """
    placed = buckets.select("key", "node").join(components.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
    placed = placed.select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("key").agg(F.count("*").alias("nodes"), F.min("component").alias("low"), F.max("component").alias("high"))
    chunks = F.ceil(F.col("nodes") / CHUNK).cast("int")
    rows = placed.join(mixed.where("low != high").select("key", chunks.alias("chunks")), "key").join(sketches, "node")
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rows = rows.select("key", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"), "node", "component", "n_shingles", "sketch")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or rows.empty:
                continue
            group = rows.groupby(["key", "first", "second"], sort=False).ngroup().to_numpy()
            bounds = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
            # The last group waits for the next batch, to see whether it goes on.
            done = len(bounds) - 1 if batch is None else len(bounds) - 2
            held = rows.iloc[bounds[done] :]
            pairs = {pair for a, b in zip(bounds[:done], bounds[1:], strict=False) for pair in _close_pairs(rows.iloc[a:b], percent, nearest)}
            yield pd.DataFrame(sorted(pairs), columns=["a", "b"], dtype="int64")

    place = ["key", "first", "second"]
    return rows.repartition(*place).sortWithinPartitions(*place).mapInPandas(run, "a long, b long").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose sets are as similar as asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            linked = []
            for i in range(batch.num_rows):
                x, y = np.array(left[i].values), np.array(right[i].values)
                both = np.sort(np.concatenate([x, y]))
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= percent * (len(both) - common))
            rows = batch.filter(pa.array(linked, pa.bool_()))
            yield pa.RecordBatch.from_arrays(rows.columns[:2], names=["a", "b"])

    left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def link_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents link when their sets of ``size``-word shingles share at least
    ``percent`` per cent of their union; words are split at white space and
    A-Z lower-cased.  A component is what links reach, named after its
    smallest id.  Null texts and texts without words have no shingles and link
    with nothing.  Rows that share an id count as one document for the name.
    """
    spark = docs.sparkSession
    bands = Bands(percent)
    source = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def describe(part: pa.RecordBatch) -> list[pa.Array]:
        hashes, bounds = shingle_sets(part.column(0), size)
        nodes = set_hashes(hashes, bounds)
        keys, rows = block_keys(hashes, bounds, bands)
        # Of equal sets read together, only the first brings its keys.
        first = np.zeros(len(nodes), bool)
        first[np.unique(nodes, return_index=True)[1]] = True
        keys, rows = keys[first[rows]], rows[first[rows]]
        order = np.argsort(rows, kind="stable")
        keys, rows = keys[order], rows[order]
        turn = keys % np.uint64(TURNS)
        blocks = [list_column(keys[turn == i].view(np.int64), np.bincount(rows[turn == i], minlength=len(nodes)), pa.int64()) for i in range(TURNS)]
        return [part.column(1), pa.array(np.diff(bounds)), _signed(nodes), pa.array(parity_sketches(hashes, bounds), pa.binary()), *blocks]

    def sets_of(part: pa.RecordBatch) -> list[pa.Array]:
        hashes, bounds = shingle_sets(part.column(0), size)
        return [part.column(1), _signed(set_hashes(hashes, bounds)), list_column(hashes.view(np.int64), np.diff(bounds), pa.int64())]

    block_columns = [f"blocks_{i}" for i in range(TURNS)]
    schema = ", ".join([f"doc_id {id_type}, n_shingles long, node long, sketch binary", *(f"{c} array<long>" for c in block_columns)])
    described = materialize(spark, _map_texts(source, schema, describe), "shingle-sets")
    shared = [materialize(spark, _buckets(described.select(F.explode(c).alias("key"), "node")), "shared-blocks") for c in block_columns]
    buckets = reduce(DataFrame.union, shared)
    members = materialize(spark, described.select("doc_id", "n_shingles", "node"), "set-members")

    # One document stands for all copies of a set.
    all_nodes = members.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    involved = buckets.select(F.col("node").alias("sharing")).distinct()
    nodes = materialize(spark, all_nodes.join(involved, F.col("node") == F.col("sharing"), "left").where("sharing IS NOT NULL OR copies > 1"), "shared-sets")
    sharing = nodes.where("sharing IS NOT NULL").select("node", "first_id")
    of_node = checked_broadcast(sharing.select(F.col("node").alias("wanted"), "first_id"), "sharing-sets")

    def pick(rows: DataFrame) -> DataFrame:
        return rows.join(of_node, (F.col("node") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("wanted", "first_id")

    sketches = pick(described.select("doc_id", "n_shingles", "node", "sketch")).select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    sketches = materialize(spark, sketches, "set-sketches")
    # Sketches and blocks have gone into tables of their own.
    discard(described)

    chosen = source.join(of_node.select("first_id"), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = _map_texts(chosen, f"doc_id {id_type}, node long, hashes array<long>", sets_of)
    sets = materialize(spark, pick(sets).select("node", "hashes").dropDuplicates(["node"]), "shingle-lists")

    hubs = buckets.where("node != hub").groupBy("node", "hub").count()
    hubs = hubs.groupBy(F.col("node").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
    links = materialize(spark, _verified(hubs, sets, percent), "shingle-links")
    components = connected_components(links)
    discard(links)
    for nearest in (True, False):
        # Written first, so that sketches have left the disk when sets are shuffled.
        close = materialize(spark, _pairs_across(buckets, components, sketches, percent, nearest), "close-pairs")
        more = materialize(spark, _verified(close, sets, percent), "shingle-links")
        discard(close)
        if not more.isEmpty():
            # Components so far are stars already, which new links only have to join.
            components = connected_components(components.select("node", "component").union(more))
        discard(more)
    discard(*shared, sets, sketches)

    of_component = nodes.join(components.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
    of_component = of_component.select("node", "first_id", F.coalesce("component", "node").alias("component"))
    first = of_component.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = of_component.join(first, "component").select(F.col("node").alias("named"), "component_id")
    named = members.join(checked_broadcast(names, "component-names"), (F.col("node") == F.col("named")) & (F.col("n_shingles") > 0), "left")
    return named.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of every component, with the columns it came with.

    Rows that share an id stay or go together; rows without an id stay.
    """
    linked = link_documents(docs, text, doc_id, size, percent).where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"))
    dropped = checked_broadcast(linked, "near-copies")
    return rows.join(dropped, F.col("row_id") == F.col("dropped_id"), "left_anti").select("row.*")
