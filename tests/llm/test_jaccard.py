import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from scrapelake.llm import jaccard
from scrapelake.llm.components import connected_components
from tests.llm.samples import ODD_TEXTS, documents, prose, words


def merge(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def brute(texts, size, percent):
    """Sizes and components by comparing every pair of sets that share a shingle."""
    sets, having, links = [], defaultdict(list), []
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set())
        common = Counter(j for shingle in sets[i] for j in having[shingle])
        links += [(i, j) for j, n in common.items() if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n)]
        for shingle in sets[i]:
            having[shingle].append(i)
    names = merge(links, range(len(texts)))
    return {(i, len(s), names[i]) for i, s in enumerate(sets)}


def near_copies(rng, original, count, edits):
    """Copies with some words replaced, so that some link with the original, some only with each other, some not at all."""
    for _ in range(count):
        copy = original.split(" ")
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = words(rng, 1)[0]
        yield " ".join(copy)


@pytest.mark.parametrize(("size", "percent", "chunk"), [(4, 85, 1000), (5, 80, 7)])
def test_components_against_all_pairs(spark, monkeypatch, size, percent, chunk):
    monkeypatch.setattr(jaccard, "CHUNK", chunk)
    rng = random.Random(size)
    texts = ODD_TEXTS + ODD_TEXTS[3:]
    for length, edits in ((6, 1), (30, 2), (120, 6), (400, 16)):
        texts += near_copies(rng, prose(rng, length), 60, edits)
    shared = prose(rng, 60)
    texts += [f"{prose(rng, 15)} {shared} {prose(rng, 15)}" for _ in range(60)]
    rng.shuffle(texts)
    docs = documents(spark, texts)
    assert {tuple(r) for r in jaccard.link_documents(docs, size=size, percent=percent).collect()} == brute(texts, size, percent)
    if chunk == 7:
        kept = jaccard.keep_one_of_each(docs, size=size, percent=percent)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {name for _, _, name in brute(texts, size, percent)}


def test_no_documents(spark):
    assert jaccard.link_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_linked_sets_always_share_a_key():
    """Also where sets are sparse enough to leave blocks empty."""
    rng, bands = random.Random(9), jaccard.Bands(85)
    for size in [6, 7, 12, 13, 40, 100, 900] * 12:
        words_a = words(rng, size + 3)
        cut = size * 15 // 100
        words_b = words_a[cut:] if rng.random() < 0.5 else words_a[: len(words_a) - cut]
        hashes, bounds = jaccard.shingle_sets(pa.array([" ".join(words_a), " ".join(words_b)]), 4)
        a, b = (set(hashes[bounds[i] : bounds[i + 1]].tolist()) for i in (0, 1))
        if a != b and 100 * len(a & b) >= 85 * len(a | b):
            keys, rows = jaccard.block_keys(hashes, bounds, bands)
            assert set(keys[rows == 0].tolist()) & set(keys[rows == 1].tolist())


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(200, 200), (7, 7), (300, 299), (299, 300)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "x long, y long")).collect()
    assert dict(map(tuple, found)) == merge([x for x in links if x[0] != x[1]], nodes)
    assert len(found) == len(nodes)


def test_only_a_part_of_the_keys_is_shuffled_at_a_time(spark, monkeypatch):
    shuffled, buckets = [], jaccard._buckets

    def counted(keys):
        shuffled.append(keys.count())
        return buckets(keys)

    monkeypatch.setattr(jaccard, "_buckets", counted)
    rng = random.Random(3)
    assert jaccard.link_documents(documents(spark, [prose(rng, 200) for _ in range(40)])).count() == 40
    assert 0 < max(shuffled) < sum(shuffled) / 2
