"""The pipeline from documents to token shards on small made-up tables with odd rows, and on empty ones."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.samples import DOCUMENT_SCHEMA, ODD_TEXTS, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary in TOKENIZER_DIR")


def _tables(spark, folder, rows, items, labels):
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_near_copies_and_benchmark_texts_go(spark, tmp_path):
    rng = random.Random(4)
    texts = [prose(rng, 120) for _ in range(30)]
    passage = prose(rng, 40)
    texts += [texts[3] + " end", texts[3], texts[5], passage] + ODD_TEXTS
    rows = [(i, text, [None, "en"][i % 2], [None, "a", "b"][i % 3], None) for i, text in enumerate(texts)]
    rows += rows[6:9]
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(20)] + [(1, None, None), (None, 1, 0), (1, 1, 0)]
    tables = _tables(spark, tmp_path, rows, [("q1", passage), ("q2", None), (None, "")], labels)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        docs = kept
    ids = [row.doc_id for row in docs.collect()]
    assert {3, 5} <= set(ids) and not {30, 31, 32, 33} & set(ids)
    places = corpus_pipeline.run(spark, tables)
    assert places.count() and places.columns == ["doc_id", "slot", "shard", "start", "tokens"]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], [])).count() == 0
