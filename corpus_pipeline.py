"""From raw documents to token shards in training order.

Each stage takes the documents that the one before has kept and is written as
a table, so a lost executor never repeats an earlier stage and a run can be
looked into between any two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrapelake.llm import decontamination, jaccard, jobs, mixing, toxicity, training_order
from scrapelake.workspace import discard, materialize, table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labelled ones doesn't take for toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~jobs.held_out())
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group whose five-word shingles overlap by 80 % or more."""
    return jaccard.keep_one_of_each(docs, size=5, percent=80)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats the benchmark word for word."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the numbers that bring each source to its share of the mix; some come twice."""
    return mixing.mix_sources(docs, jobs.MIX_WEIGHTS, jobs.MIX_BUDGET, jobs.MIX_MOST)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards in training order, and where in them each document lies."""
    return training_order.write_training_order(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark texts", remove_benchmark_texts),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the result of the last."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        before, docs = docs, materialize(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
        if number:
            discard(before)
    return docs
