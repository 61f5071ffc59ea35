import os
import random
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pytest

from scrapelake.llm import training_order
from scrapelake.llm.training_order import decode, slots, write_training_order
from tests.llm.samples import ODD_TEXTS, documents, prose

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("count", [1, 2, 3, 10, 101, 4096, 5000])
def test_slots_are_a_permutation_per_key(count):
    found = [slots(np.arange(count), count, key) for key in (0, 1)]
    assert all(sorted(f) == list(range(count)) for f in found)
    if count > 100:
        assert (found[0] != found[1]).mean() > 0.9
        assert abs(np.corrcoef(found[0], np.arange(count))[0, 1]) < 0.2


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary in TOKENIZER_DIR")
def test_documents_come_back_from_the_shards(spark, tmp_path):
    rng = random.Random(8)
    texts = ODD_TEXTS + [prose(rng, rng.randint(0, 200)) for _ in range(80)] + ["<|endoftext|> \r\n\0 tail", " " * 2_000_000 + "x"]
    stored = str(tmp_path / "docs")
    documents(spark, texts).repartition(5).write.parquet(stored)
    out, length, shard_slots = str(tmp_path / "shards"), 16, 50
    places = write_training_order(spark.read.parquet(stored), VOCABULARY, out, length, shard_slots, key=3).collect()
    shards = {int(f.parent.name.split("=")[1]): np.frombuffer(f.read_bytes(), "<u2").reshape(-1, length) for f in Path(out).glob("shard=*/part-*")}
    assert all(len(shards[s]) == shard_slots for s in range(len(shards) - 1))
    assert all(not shard[:, -1].any() for shard in shards.values())
    pieces = defaultdict(list)
    for row in places:
        ids = shards[row.shard][row.slot % shard_slots]
        pieces[row.doc_id].append(ids[row.start : row.start + row.tokens])
    assert len({r.slot for r in places}) == sum(map(len, shards.values()))
    vocabulary = Path(VOCABULARY).read_bytes()
    for doc_id, text in enumerate(texts):
        ids = np.concatenate(pieces[doc_id])
        assert ids[-1] == 0 and np.count_nonzero(ids) == len(ids) - 1
        assert decode(vocabulary, ids) == (text or "")


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary in TOKENIZER_DIR")
def test_no_documents(spark, tmp_path):
    stored = str(tmp_path / "docs")
    documents(spark, ["x"]).limit(0).write.parquet(stored)
    assert write_training_order(spark.read.parquet(stored), VOCABULARY).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary in TOKENIZER_DIR")
def test_only_a_part_of_the_sequences_is_shuffled_at_a_time(spark, tmp_path, monkeypatch):
    out, written = tmp_path / "shards", [0]

    @contextmanager
    def watched(session):
        yield
        written.append(sum(f.stat().st_size for f in out.glob("shard=*/part-*")))

    monkeypatch.setattr(training_order, "brief_shuffles", watched, raising=False)
    rng = random.Random(2)
    stored = str(tmp_path / "docs")
    documents(spark, [prose(rng, 100) for _ in range(100)]).write.parquet(stored)
    write_training_order(spark.read.parquet(stored), VOCABULARY, str(out), length=64, shard_slots=20)
    assert 0 < np.diff(written).max() < written[-1] / 2
