"""Writing documents as token ids in the order in which training reads them.

Each document's tokens are cut into sequences of one length.  A keyed Feistel
permutation gives every sequence its slot in the global order: it maps a
square of numbers just above the number of sequences onto itself, and steps
again from numbers that are too large (cycle-walking).  No slot is stored or
sorted for that, and any slot's sequence can be computed.

Slots are cut into ranges, one shard each.  A shard is a plain array of 16-bit
ids, little-endian, with a fixed stride per sequence, so a reader finds slot s
at byte ``s % shard_slots * stride`` and can stop and resume anywhere.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from scrapelake.llm.words import mix, row_slices
from scrapelake.workspace import brief_shuffles, discard, materialize, new_folder

ROUNDS = 4
# Shards are written in so many turns, so that only a part of all sequences is in a shuffle at a time.
TURNS = 4
# How rank files of byte-level vocabularies split text before merging, written so that runs are taken whole.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

MOST_SPACE = 100_000
_LONG_SPACE = re.compile(rf"\s{{{MOST_SPACE}}}")


def slots(indexes: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed permutation of ``0 .. count - 1`` sends each index."""
    side = math.isqrt(max(count - 1, 0)) + 1
    result = indexes.astype(np.int64)
    walking = np.arange(len(result))
    while len(walking):
        left, right = np.divmod(result[walking], side)
        for turn in range(ROUNDS):
            pushed = (mix(right.astype(np.uint64), key * ROUNDS + turn) % np.uint64(side)).astype(np.int64)
            left, right = right, (left + pushed) % side
        result[walking] = left * side + right
        walking = walking[result[walking] >= count]
    return result


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    lines = [line.split() for line in vocabulary.splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if max(ranks.values()) >= 2**16 - 1:
        raise ValueError("ids of this vocabulary don't fit in 16 bits")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode(vocabulary: bytes, text: str | None) -> np.ndarray:
    """Ids of a text plus one, then the boundary 0.

    Texts are cut within very long runs of white space, which the splitter can't
    take whole; they decode to the same text.
    """
    encoding = _encoding(vocabulary)
    text = text or ""
    if len(text) < MOST_SPACE:
        ids = encoding.encode_to_numpy(text, disallowed_special=())
    else:
        cuts = [0, *(found.end() for found in _LONG_SPACE.finditer(text)), len(text)]
        ids = np.concatenate([encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in pairwise(cuts)])
    return np.append(ids + 1, 0).astype("<u2")


def decode(vocabulary: bytes, ids: np.ndarray) -> str:
    """The text of ids as written, without boundaries."""
    return _encoding(vocabulary).decode([int(i) - 1 for i in ids if i])


def write_training_order(
    docs: DataFrame,
    vocabulary: str,
    out: str | None = None,
    length: int = 1024,
    shard_slots: int = 65_536,
    key: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Write all documents as shards of token sequences and return where each document lies.

    ``vocabulary`` is the path of a byte-level rank file, which lists a token in
    base64 and its id per line.

    Written ids are the vocabulary's plus one; 0 ends a document and fills up
    the last sequence of an input partition.  Each sequence has ``length`` ids,
    of which the last is always 0.  The result has a row per document and
    sequence: ``doc_id, slot, shard, start, tokens``, the place in the sequence
    and the number of ids there, the document's final 0 included.  Null texts
    are written as empty.  Shards lie in ``out``, a new folder unless given.
    """
    spark = docs.sparkSession
    out = out or new_folder(spark, "training-order")
    ranks = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())
    room = length - 1
    source = docs.select(F.col(text).cast("string").alias("text"), F.col(doc_id).alias("doc_id"))
    id_type = source.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, rest = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")

        def rows(doc_ids: pa.Array, documents: list[np.ndarray]) -> pa.RecordBatch:
            """A row per document, with the sequences that it completes."""
            nonlocal total, rest
            sizes = np.array([len(ids) for ids in documents], np.int64)
            ends = total + np.cumsum(sizes)
            ids = np.concatenate([rest, *documents])
            whole = len(ids) // room
            # Low and high bytes compress better apart.
            halves = ids[: whole * room].view(np.uint8).reshape(-1, room, 2)
            completed = np.diff(ends // room, prepend=total // room).astype(np.int32)
            bounds = np.concatenate([np.zeros(1, np.int32), np.cumsum(completed, dtype=np.int32)])
            low, high = (
                pa.ListArray.from_arrays(pa.array(bounds), pa.array([row.tobytes() for row in halves[:, :, i]], pa.binary())) for i in (0, 1)
            )
            total, rest = int(ends[-1]), ids[whole * room :]
            columns = [doc_ids, pa.array(np.full(len(sizes), part, np.int32)), pa.array(ends - sizes), pa.array(sizes), low, high]
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "first", "tokens", "low", "high"])

        for batch in batches:
            for few in row_slices(batch, 0):
                yield rows(few.column(1), [encode(ranks.value, t.as_py()) for t in few.column(0)])
        if len(rest):
            # No document: only what fills up the last sequence.
            filled = rows(pa.nulls(1, id_arrow), [np.zeros(room - len(rest), "<u2")])
            yield filled.set_column(3, "tokens", pa.array([0]))

    id_arrow = to_arrow_type(source.schema["doc_id"].dataType)
    schema = f"doc_id {id_type}, part int, first long, tokens long, low array<binary>, high array<binary>"
    packed = materialize(spark, source.mapInArrow(pack, schema), "token-sequences", compression="zstd")
    totals = packed.groupBy("part").agg(F.sum(F.size("low")).alias("sequences")).collect()
    count, offsets = 0, {}
    for part, sequences in sorted(totals):
        offsets[part] = count
        count += sequences

    shards = -(-count // shard_slots)
    turns = max(1, min(TURNS, shards))

    def place(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, number = (np.array(batch.column(i), np.int64) for i in (0, 1))
            placed = slots(np.array([offsets[p] for p in part.tolist()], np.int64) + number, count, key)
            now = placed // shard_slots % turns == turn
            placed, batch = placed[now], batch.filter(pa.array(now))
            low, high = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(placed), room) for i in (2, 3))
            payload = [row.tobytes() for row in np.stack([low, high], axis=2)]
            yield pa.RecordBatch.from_arrays([pa.array(placed), pa.array(payload, pa.binary())], names=["slot", "ids"])

    halves = F.posexplode(F.arrays_zip("low", "high")).alias("pos", "ids")
    numbered = packed.select("part", F.floor(F.col("first") / room).alias("begun"), halves)
    numbered = numbered.select("part", F.col("begun") + F.col("pos"), "ids.low", "ids.high")
    shard = F.floor(F.col("slot") / shard_slots).alias("shard")
    for turn in range(turns):
        sequences = numbered.mapInArrow(partial(place, turn=turn), "slot long, ids binary")
        # The text writer puts any bytes as they are, and a separator after each row: here the closing 0.
        ordered = sequences.select(shard, "slot", F.col("ids").cast("string").alias("value")).repartition("shard").sortWithinPartitions("shard", "slot")
        writer = ordered.select("shard", "value").write.partitionBy("shard").option("lineSep", "\0\0")
        with brief_shuffles(spark):
            writer.mode("append" if turn else "error").text(out)
    lengths = materialize(spark, packed.where("tokens > 0").select("doc_id", "part", "first", "tokens"), "token-lengths")
    discard(packed)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, first, tokens = (np.array(batch.column(i), np.int64) for i in (1, 2, 3))
            sequence = first // room
            pieces = (first + tokens - 1) // room - sequence + 1
            row = np.repeat(np.arange(len(part)), pieces)
            sequence = sequence[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(first[row], sequence * room)
            end = np.minimum((first + tokens)[row], (sequence + 1) * room)
            placed = slots(np.array([offsets[p] for p in part.tolist()], np.int64)[row] + sequence, count, key)
            columns = [batch.column(0).take(pa.array(row)), *map(pa.array, (placed, placed // shard_slots, start % room, end - start))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "slot", "shard", "start", "tokens"])

    return lengths.mapInArrow(locate, f"doc_id {id_type}, slot long, shard long, start long, tokens long")
