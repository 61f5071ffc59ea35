"""Exact copies of texts: very common texts are settled where they are read, only the rest is shuffled.

A text that a large share of all rows repeats would send that share to one
task.  A frequent-items sketch in the manner of Misra and Gries names such
texts in one pass.  The sketch only nominates: each nominated text is counted
exactly, and the few rows that stay are broadcast, so all other copies are
settled without a shuffle.  Every other text goes through an ordinary shuffle of
its digest, where no group is large.  A text that the sketch misses costs time,
never a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrapelake.workspace import materialize

# Texts that are settled where they are read: any that has more than about one row in a thousand.
MOST_COMMON = 1_000
# Counters of the sketch; its counts are off by a few rows in this many.
COUNTERS = 10_000
# Sketches that meet in the last task, however many tasks made them.
_MERGED_AT_ONCE = 64


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space, in hex; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "), 256)


def _common(digests: DataFrame) -> DataFrame:
    """At most ``MOST_COMMON`` keys of digests that may be frequent."""
    part = F.pmod(F.spark_partition_id(), F.lit(_MERGED_AT_ONCE)).alias("part")
    counters = digests.select(part, "key").groupBy("part").agg(F.expr(f"approx_top_k_accumulate(key, {COUNTERS})").alias("counters"))
    # Grouped, as without rows there is no sketch to combine.
    top = counters.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(counters, {COUNTERS}), {MOST_COMMON})").alias("top"))
    return top.select(F.explode("top.item").alias("key"))


def _first_rows(digests: DataFrame) -> DataFrame:
    """Per digest, the row that stays (the smallest id, null last, then the first row) and the number of rows."""
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    groups = digests.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    return groups.select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")


def _digests(docs: DataFrame, text: str, doc_id: str) -> tuple[DataFrame, DataFrame]:
    """The written digests of all rows, and what stays of the common ones: at most ``MOST_COMMON`` rows."""
    spark = docs.sparkSession
    digest = text_digest(F.col(text))
    digests = docs.select(F.col(doc_id).alias("id"), F.monotonically_increasing_id().alias("row"), digest.alias("digest"))
    digests = materialize(spark, digests.withColumn("key", F.xxhash64("digest")), "text-digests")
    nominated = digests.join(F.broadcast(_common(digests)), "key", "left_semi")
    return digests, materialize(spark, _first_rows(nominated), "common-texts")


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every row's group of equal texts: ``id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal if they differ only in the ASCII white space between words;
    null counts as empty.  One row of each group is kept: the one with the
    smallest id, a null id last.  Of rows that share that id too, one is kept.
    An empty table gives no rows.
    """
    digests, common = _digests(docs, text, doc_id)
    settled = digests.join(F.broadcast(common), "digest")
    rest = digests.join(F.broadcast(common), "digest", "left_anti")
    # Most texts have no copy; they need no partner in the join.
    groups = _first_rows(rest).where("group_size > 1")
    marked = settled.unionByName(rest.join(groups, "digest", "left"), allowMissingColumns=True)
    single = F.col("group_size").isNull()
    return marked.select(
        "id",
        "digest",
        F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
    )


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns; of rows alike in text and id, any one.

    Copies of common texts go where they are read, so of those only rows with
    the smallest id meet in the shuffle.
    """
    _, common = _digests(docs, text, doc_id)
    common = common.select(F.col("digest").alias("common_digest"), "keep_id")
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(doc_id).alias("id"), text_digest(F.col(text)).alias("digest"))
    rows = rows.join(F.broadcast(common), F.col("digest") == F.col("common_digest"), "left")
    rows = rows.where(F.col("common_digest").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    # All but the first row per text go before the shuffle.
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last()))
    return rows.withColumn("place", place).where("place = 1").select("row.*")
