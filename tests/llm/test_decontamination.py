import random
import re
from collections import defaultdict

import pytest

from scrapelake.llm.decontamination import match_benchmark, matched_words, remove_contaminated
from tests.llm.samples import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return tuple(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute(texts, items):
    windows = defaultdict(set)
    for item, text in items:
        found = split(text)
        size = min(13, len(found))
        for k in range(len(found) - size + 1 if size else 0):
            windows[found[k : k + size]].add(item)
    for text in texts:
        found, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(found) - size + 1):
                if found[k : k + size] in windows:
                    hit.update(range(k, k + size))
                    names |= windows[found[k : k + size]]
        yield len(found), len(hit), sorted(str(n) for n in names if n is not None)


def stands_whole(found, start, length, items):
    """Whether some item has this stretch at a place from which it can be followed no further."""
    for item in items:
        for k in range(len(item) - length + 1):
            if item[k : k + length] == found[start : start + length]:
                before = k and start and item[k - 1] == found[start - 1]
                after = item[k + length : k + length + 1]
                if not before and not (after and after == found[start + length : start + length + 1]):
                    return True
    return False


@pytest.mark.parametrize("block_bytes", [1 << 23, 300])
def test_matches_against_every_window(spark, block_bytes):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.randint(1, 40))) for i in range(12)]
    items += [(50, items[0][1]), (None, items[1][1]), (51, None), (52, ""), (53, "so so " * 20), items[2]]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        passage = rng.choice(items)[1] or ""
        cut = passage[rng.randint(0, 40) : rng.randint(60, 300)].upper()
        texts.append(prose(rng, rng.randint(0, 60)) + rng.choice([" ", ""]) + cut + " " + prose(rng, rng.randint(0, 200)))
    texts += ["so " * 500, items[3][1] * 20]
    docs = documents(spark, texts).withColumnRenamed("lang", "Items")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = match_benchmark(docs, benchmark, block_bytes=block_bytes).withColumn("n_hit", matched_words()).collect()
    expected = list(brute(texts, items))
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.n_hit, row["items"]) == expected[row.doc_id], texts[row.doc_id]
        words, matches = split(texts[row.doc_id]), list(zip(row.match_starts, row.match_lengths, strict=True))
        assert row.n_hit == len({k for start, length in matches for k in range(start, start + length)})
        assert all(stands_whole(words, *match, [split(text) for _, text in items]) for match in matches)
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, (n, hit, _) in enumerate(expected) if not hit or 20 * hit < n}


def test_longest_match_has_its_place(spark):
    rng = random.Random(4)
    item = prose(rng, 30)
    docs = documents(spark, [f"first words {item} and more"])
    row = match_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).first()
    assert (row.match_starts, row.match_lengths) == ([2], [len(split(item))])


@pytest.mark.parametrize("block_bytes", [1 << 23, 100])
def test_matches_of_different_items_stay_apart(spark, block_bytes):
    a, b = ([f"{name}{k}" for k in range(20)] for name in "ab")
    # The third item begins as the first one ends, so a text can pass from one to the other.
    items = [(k, " ".join(text)) for k, text in enumerate([a, b, a[5:] + b[:9]])]
    texts = [a[3:16] + b[4:17], a + b[:9], ["x"] + a[:18] + ["y"]]
    rows = match_benchmark(documents(spark, [" ".join(t) for t in texts]), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    found = {row.doc_id: (list(zip(row.match_starts, row.match_lengths)), row.n_matched) for row in rows}
    assert found == {0: ([(0, 13), (13, 13)], 26), 1: ([(0, 20), (5, 24)], 29), 2: ([(1, 18)], 18)}


def test_long_repetitions_take_time_in_proportion(spark):
    docs, benchmark = documents(spark, ["so " * 300_000]), spark.createDataFrame([(1, "so " * 40)], "item_id long, text string")
    assert match_benchmark(docs, benchmark).first().n_matched == 300_000


def test_empty_tables(spark):
    docs, benchmark = documents(spark, ["some words"]), spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert match_benchmark(docs.limit(0), benchmark).count() == 0
    assert match_benchmark(docs, benchmark.limit(0)).first().match_starts == []
