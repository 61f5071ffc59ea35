"""Phrases against counting in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from scrapelake.llm import phrases
from tests.llm.samples import ODD_TEXTS, documents


def _expected(rows, min_count, most_words, top):
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in row.text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] == f[p]}
        scored = []
        for p in candidates - inside:
            cuts = [(1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], start=1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def _texts(rng):
    vocabulary = ["Red", "red", "fox", "É", "é", "den", "a", "b", "run-on", "\x1f"]
    out = []
    for _ in range(200):
        words = rng.choices(vocabulary, k=rng.randint(0, 30))
        for _ in range(rng.randint(0, 3)):
            words += rng.choice(["over the hills and far", "over the hills", "New York City", "a a a a a a"]).split()
        out.append("".join(w + rng.choice([" "] * 8 + ["\t", "  ", ", ", "\n"]) for w in words))
    return out


@pytest.mark.parametrize("bits", [phrases.TABLE_BITS, 64])
def test_matches_counting_all_phrases(spark, monkeypatch, bits):
    monkeypatch.setattr(phrases, "TABLE_BITS", bits)
    texts = _texts(random.Random(3)) + ODD_TEXTS
    rows = [(i, text, ["en", None, "de"][i % 5 % 3]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    for min_count, most_words, top in ((5, 5, 2000), (3, 3, 7), (12, 2, 50)):
        got = phrases.mine_phrases(docs, min_count=min_count, most_words=most_words, top=top)
        expected = _expected(rows=docs.collect(), min_count=min_count, most_words=most_words, top=top)
        assert expected and sorted(map(tuple, got.collect())) == expected


def test_products_beyond_64_bits(spark):
    row = "3000000000L a, 4000000000000000L n, array(3000000001L) heads, array(3000000002L) tails"
    cut = spark.sql(f"SELECT {row}").select(phrases._weakest_cut(2).alias("cut")).first().cut
    assert cut.score == 1000 * 3000000000 * 4000000000000000 // (3000000001 * 3000000002)


def test_nothing_frequent(spark):
    assert phrases.mine_phrases(documents(spark, ["a b c", None, ""])).count() == 0
    assert phrases.mine_phrases(documents(spark, [])).count() == 0
