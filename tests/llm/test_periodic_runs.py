"""Periodic runs against a search that tries every period and place."""

import random

from scrapelake.llm.periodic_runs import collapse_runs
from tests.llm.samples import ODD_TEXTS, documents, prose, words


def _expected(text):
    """Runs and remaining text, by comparing all words at every distance."""
    w = (text or "").encode().split()
    runs, gone = [], set()
    for period in range(1, len(w) // 4 + 1):
        start = 0
        while start + period < len(w):
            end = start
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            length = end - start + period
            stretch = w[start : start + length]
            if length >= max(6, 4 * period) and not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                runs.append((start, length, period))
                gone.update(range(start + period, start + length))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()


def _repeating(rng):
    """Words of which some stretches repeat, whole or cut off, also within one another."""
    out = words(rng, rng.randint(0, 10))
    for _ in range(rng.randint(1, 4)):
        unit = rng.choices("ab" if rng.random() < 0.5 else "abcdefg", k=rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 16, 17, 33]))
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 6) + ["x"]
        out += (unit * 9)[: rng.randint(1, 6 * len(unit))] + words(rng, rng.randint(0, 2))
    return rng.choice([" ", "\n", " \t "]).join(out)


def _check(docs):
    got = collapse_runs(docs).collect()
    assert len(got) == docs.count()
    for row in got:
        runs, text = _expected(row.text)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == text
        assert row.n_words == len((row.text or "").encode().split())


def test_matches_a_search_of_all_periods(spark):
    rng = random.Random(11)
    texts = [_repeating(rng) for _ in range(300)] + [" ".join(rng.choices("ab", k=80)) for _ in range(100)]
    texts += [prose(rng, 200)] * 3 + ODD_TEXTS
    _check(documents(spark, texts))


def test_long_text_of_one_word_and_one_long_period(spark):
    unit = words(random.Random(1), 50_000)
    docs = documents(spark, ["go " * 1_000_000, " ".join(unit * 4), " ".join(unit * 4)[:-1] + "!"])
    runs = [[tuple(r) for r in row.runs] for row in collapse_runs(docs, keep=["doc_id"]).sort("doc_id").collect()]
    assert runs[0] == [(0, 1_000_000, 1)]
    assert runs[1] == [(0, 200_000, 50_000)]
    assert (0, 199_999, 50_000) not in runs[2]


def test_clashing_columns_and_no_documents(spark):
    docs = spark.createDataFrame([(None, "a " * 9, 3), (None, None, 4)], "doc_id long, text string, Runs int")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    assert sorted(row.collapsed for row in got.collect()) == ["", "a"]
    assert collapse_runs(docs.where("false")).count() == 0
