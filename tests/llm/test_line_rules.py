import random
import re
from collections import Counter

import pytest

from scrapelake.llm.line_rules import judge_documents, remove_common_lines
from tests.llm.samples import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_counts(text):
    text = text or ""
    found = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = list(zip(found, found[1:], found[2:]))
    often = {t for t, n in Counter(triples).items() if n > 1}
    repeated = {k + i for k, t in enumerate(triples) if t in often for i in range(3)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_against_plain_python(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [prose(rng, rng.randint(0, 300)) for _ in range(60)]
    texts += [t + t for t in texts[-5:]] + texts[-3:]
    rows = judge_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = brute_counts(texts[row.doc_id])
        assert tuple(row[1:6]) == counts, texts[row.doc_id]
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_common_lines_deplete_all_but_the_first_document(spark):
    rng = random.Random(2)
    notice = [prose(rng, 12).replace("\n", " ") for _ in range(5)]
    copies = ["\n".join([*notice, f"Page {i} of 40 in this list", prose(rng, 8)]) for i in range(30)]
    clean = ["\n".join([notice[0], prose(rng, 80)]) for _ in range(30)]
    docs = documents(spark, copies + clean, sources=["host"])
    kept = {row.doc_id for row in judge_documents(docs, max_documents=20).collect() if row.kept}
    assert kept == {0, *range(30, 60)}
    elsewhere = documents(spark, copies, sources=["a", "b", None])
    assert all(row.kept for row in judge_documents(elsewhere, max_documents=20).collect())


@pytest.mark.parametrize("most_shared", [1000, 0])
def test_common_lines_are_taken_out_of_the_texts(spark, most_shared):
    rng = random.Random(3)
    own = [prose(rng, 60).strip() for _ in range(12)]
    texts = [f"All rights  reserved, {1990 + k}\n\n{body}\nüber uns und MEHR davon\n{'short line' if k % 2 else ''}" for k, body in enumerate(own)]
    texts += ["über uns und mehr davon", "all rights reserved, 2007\nüber uns und mehr davon\n", None, ""]
    rows = remove_common_lines(documents(spark, texts, sources=["host"]), max_documents=5, min_line_words=4, most_shared=most_shared).collect()
    found = {row.doc_id: (row.text, row.common_words) for row in rows}
    assert found.pop(0) == (texts[0], 0)
    rest = {k: (f"\n{own[k]}\n{'short line' if k % 2 else ''}", 9) for k in range(1, 12)}
    assert found == rest | {12: ("", 5), 13: ("", 9), 14: (None, 0), 15: ("", 0)}


def test_a_rest_below_the_least_length_is_rejected(spark):
    notice = "one two three four five six seven eight nine ten " * 2
    docs = documents(spark, [f"{notice}\n{prose(random.Random(k), 40)}" for k in range(8)], sources=["host"])
    assert {row.doc_id for row in judge_documents(docs, max_documents=5).collect() if row.kept} == {0}


def test_the_limit_follows_the_size_of_the_host(spark):
    notice = "subscribe to our letter for more of this"
    small = [f"{prose(random.Random(k), 60).strip()}\n{notice}\nread more" for k in range(20)]
    docs = documents(spark, small, sources=["small"])
    left = {row.doc_id: row.text for row in remove_common_lines(docs).collect()}
    assert [k for k, text in left.items() if notice in text or "read more" in text] == [0]
    # The same twenty are a small part of a larger host, which keeps its lines.
    large = documents(spark, small + [prose(random.Random(k), 9) for k in range(20, 220)], sources=["large"])
    assert remove_common_lines(large, max_share=0.1).where("common_words > 0").count() == 0
    assert remove_common_lines(large, max_share=0.05).where("common_words > 0").count() == 19


def test_no_documents(spark):
    assert judge_documents(documents(spark, ["x"]).limit(0)).count() == 0
