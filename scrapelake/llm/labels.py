"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrapelake.workspace import materialize

# Labelled documents that a classifier is fitted on.
MOST_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", doc_id: str = "doc_id", most_rows: int = MOST_ROWS) -> DataFrame:
    """At most ``most_rows`` labelled documents, picked by a hash of their ids: ``text``, ``label``, ``place``.

    ``place`` is a number from 0 to 999 that deals the rows out to folds.
    Rows with a null label or id are left out.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    place = F.xxhash64(F.col(doc_id).cast("string"))
    picked = known.select(F.col(doc_id).alias("labelled_id"), F.col(label).cast("double").alias("label"), place.alias("order"))
    picked = materialize(spark, picked.orderBy("order", "label").limit(most_rows), "label-sample")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(picked), F.col("id") == F.col("labelled_id"))
    return materialize(spark, found.select("text", "label", F.pmod("order", F.lit(1000)).cast("int").alias("place")), "labelled-texts")
