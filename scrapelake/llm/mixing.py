"""Mixing sources to target weights by whole copies of documents.

A source's target divided by its size says how often each of its documents
should appear, say 1.3 times.  Every document gets the whole part; the
fractional parts are rounded by pivotal sampling: two documents exchange
probability, in a random direction, until one of them is at 0 or 1.  The
exchange is weighted by size, so the expected number of words never changes,
and each document keeps its own probability on average.

Each bucket of a source's documents leaves at most one open document.  Those
meet in the next level of a reduction tree, until one is left per source,
which a coin decides.  So a source misses its target by less than one
document.  Only ids and sizes are shuffled.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.llm.words import word_count
from scrapelake.workspace import materialize

# Documents per bucket at each level of the tree.
FAN_IN = 4_000
# A share this close to 0 or 1 is taken as reached.
ROUNDING = 1e-12


def source_targets(sizes: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """Each source's target: ``budget`` times all words shared by weight, at most ``most`` times the source's size.

    ``sizes`` has a row per source with its ``source_size``.  Sources take the
    weights in turn by name, null last.  What a full source can't take goes to
    the others by weight until none is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    # Sources fill up in order of limit per weight.  The level is what a unit of weight gets once all before are full.
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * float(budget) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / open_weight).withColumn("place", F.row_number().over(filling))
    first_open = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)
    level = F.coalesce(first_open["level"], F.lit(float("inf")))
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select("source", "source_size", "target")


def round_pairs(sizes: list[float], shares: list[float], draws: list[float]) -> int:
    """Round ``shares`` in place to 0 or 1, but for one at most, keeping the sum of size times share.

    Returns the index of the share that stays open, or -1.
    """
    held = -1
    for k in range(len(shares)):
        if not 0.0 < shares[k] < 1.0:
            continue
        if held < 0:
            held = k
            continue
        a, b = held, k
        to_a = min((1 - shares[a]) * sizes[a], shares[b] * sizes[b])
        to_b = min(shares[a] * sizes[a], (1 - shares[b]) * sizes[b])
        # These odds leave both shares unchanged on average.
        moved = to_a if draws[k] * (to_a + to_b) < to_b else -to_b
        held = -1
        for i, share in ((a, shares[a] + moved / sizes[a]), (b, shares[b] - moved / sizes[b])):
            if ROUNDING < share < 1 - ROUNDING:
                shares[i], held = share, i
            else:
                shares[i] = float(round(share))
    return held


def _round_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    # Large documents first, so that the one left open at the end is small.
    rows = rows.sort_values(["size", "draw", "id"], ascending=False, ignore_index=True)
    shares = rows["share"].tolist()
    held = round_pairs(rows["size"].tolist(), shares, rows["draw"].tolist())
    rows["share"] = shares
    rows["open"] = rows.index == held
    return rows


def plan_copies(
    docs: DataFrame,
    weights: list[float],
    budget: float,
    most: float,
    seed: int = 0,
    size: Column | None = None,
    doc_id: str = "doc_id",
    source: str = "source",
    fan_in: int = FAN_IN,
) -> DataFrame:
    """How often the mix takes each document: ``id, source, size, source_size, target, copies``.

    ``size`` is the number of words of ``text`` unless given; null texts have
    size 0.  Documents of size 0 add nothing and are taken as often as the
    whole part of their source's rate.  Rows that share source and id count as
    one document with their sizes added.  The result depends on ids, sizes and
    ``seed`` only, not on how rows are spread over tasks.
    """
    spark = docs.sparkSession
    sizes = F.coalesce(word_count("text") if size is None else size, F.lit(0)).cast("long")
    units = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), sizes.alias("size"))
    units = materialize(spark, units.groupBy("source", "id").agg(F.sum("size").alias("size")), "mix-sizes")
    per_source = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(per_source, weights, budget, most)
    targets = materialize(spark, targets.join(per_source.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mix-targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(1 << 53)
    joined = units.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    state = joined.select(
        "id", "source", "size", "source_size", "target",
        F.floor(rate).alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("share"),
        draw.alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.ceil(F.col("documents") / fan_in)).alias("bucket"),
    )
    schema = state.withColumn("open", F.lit(True)).schema
    settled = []
    while True:
        rounded = materialize(spark, state.groupBy("source", "bucket").applyInPandas(_round_bucket, schema), "mix-level")
        if largest <= fan_in:
            break
        settled.append(rounded.where("NOT open"))
        state = rounded.where("open").drop("open").withColumn("bucket", F.floor(F.col("bucket") / fan_in))
        largest = -(-largest // fan_in)
    settled.append(rounded.withColumn("share", F.when(F.col("open"), (F.col("draw") < F.col("share")).cast("double")).otherwise(F.col("share"))))
    copies = (F.col("whole") + F.col("share")).cast("long").alias("copies")
    return reduce(DataFrame.unionByName, settled).select("id", "source", "size", "source_size", "target", copies)


def mix_sources(docs: DataFrame, weights: list[float], budget: float, most: float, **options) -> DataFrame:
    """The mix itself: each document as often as ``plan_copies`` says, with the columns it came with."""
    doc_id, source = options.get("doc_id", "doc_id"), options.get("source", "source")
    copies = plan_copies(docs, weights, budget, most, **options).where("copies > 0").select(F.col("id").alias("mix_id"), F.col("source").alias("mix_source"), "copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), F.col(source).alias("row_source"))
    same = F.col("row_id").eqNullSafe(F.col("mix_id")) & F.col("row_source").eqNullSafe(F.col("mix_source"))
    taken = rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("row.*")
