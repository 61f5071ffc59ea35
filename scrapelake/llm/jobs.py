"""Jobs over a folder of stored tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapelake.llm import conversations, decontamination, exact_copies, jaccard, line_rules, mixing, phrases, quality, toxicity, training_order, url_filter
from scrapelake.llm import personal_data as finder
from scrapelake.workspace import table_path

URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
# The mix repeats text up to twice and is half as large again as all sources together.
MIX_WEIGHTS, MIX_BUDGET, MIX_MOST = [3, 1, 2], 1.5, 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary_path() -> str:
    """The vocabulary that jobs write tokens with, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def held_out() -> Column:
    """Whether a document is kept for measuring classifiers: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with its host, path, the rule that decides and the verdict."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES, keep=["page_id"])


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's repetition counts, whether the quality rules keep it, and its text without common lines."""
    return line_rules.judge_documents(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands word for word in the benchmark, and in which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.col("text").alias("body"))
    found = decontamination.match_benchmark(docs, _table(spark, tables_dir, "benchmark"), text="body", keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        decontamination.matched_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        "items",
        "match_starts",
        "match_lengths",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes, repeats counted."""
    plan = mixing.plan_copies(_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_BUDGET, MIX_MOST)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source", "copies")


def _scored(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, learned from labels outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    weights = quality.fit_quality(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    return _scored(quality.score_quality(docs, weights, keep=["doc_id"]), limit=0.3)


def document_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from labels outside the held-out fifth."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out()))
    return _scored(toxicity.score_toxicity(docs, model, keep=["doc_id"]), limit=0.5)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: sets of four-word shingles that share 85 % of their union."""
    return jaccard.link_documents(_table(spark, tables_dir, "documents"), size=4, percent=85)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token shards in training order, and the place of each."""
    return training_order.write_training_order(_table(spark, tables_dir, "documents"), vocabulary_path())


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict forms, their digest, and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = finder.find_personal_data(docs, finder.fit_proposals(docs), keep=["doc_id"])
    strict = F.filter("spans", lambda s: s["strict"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, finder.KINDS), F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations in chat markup, without those that only begin or repeat another."""
    turns = _table(spark, tables_dir, "conversations")
    return conversations.render_conversations(conversations.maximal_conversations(turns))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts, white space aside, and which one of it stays."""
    marked = exact_copies.mark_copies(_table(spark, tables_dir, "documents"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those that occur 100 times."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))
