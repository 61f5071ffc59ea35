"""All addresses and numbers here are made up for the test."""

import random
import re
import time

import pytest

from scrapelake.llm.personal_data import find_personal_data, find_spans, fit_proposals, passes_luhn, proposals, redact, redact_personal_data, strict_spans
from tests.llm.samples import ODD_TEXTS, documents, prose

PIECES = ["a.b@c.de", "@", "x@y", "a@b@c-d.e.f", "1.2.3.4", "256.1.1.1", "0001.2.3.04", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467", "4539148803436468", "45391488-03436467 1",
          "+1 (017) 555-7713", "+49 30 1234567", "+1", "++1+2 3", "+12345678901234567", "é", "１２", ".", "-", " ", "7", "\n", "%+._-@a.b", "9" * 5000, "a" * 3000]


def brute(text):
    """The plain patterns, one after the other."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p[-50:]) <= 255 and len(p) < 50 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 16, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


def test_strict_spans_against_the_plain_patterns():
    rng = random.Random(11)
    for _ in range(1500):
        text = rng.choice(["", " "]).join(rng.choices(PIECES[:-2], k=rng.randint(0, 12)))
        assert strict_spans(text) == brute(text), text
    for text in [*PIECES, *(t or "" for t in ODD_TEXTS)]:
        assert strict_spans(text) == brute(text)


def test_long_runs_take_no_quadratic_time():
    for run in ("1" * 400_000, "a" * 400_000 + "@", "1." * 200_000, "+1 " * 100_000, "a@" * 200_000, "(1) " * 100_000):
        find_spans(run, None)


@pytest.mark.parametrize("number", ["4539 1488 0343 6467", "79927398713"])
def test_check_sum(number):
    digits = number.replace(" ", "")
    assert passes_luhn(digits) and not passes_luhn(digits[:-1] + str((int(digits[-1]) + 1) % 10))


@pytest.mark.parametrize("at", [" at ", " AT ", "(at)", " (at) ", "[ at ]", " [at] "])
@pytest.mark.parametrize("dot", [".", " dot ", "(dot)", " [dot] ", "[ DOT ]"])
def test_every_written_out_address_is_proposed(at, dot):
    address = f"jane{at}mail{dot}org"
    assert ("email", 6, 6 + len(address)) in proposals(f"Write {address}", [])


def test_other_forms_are_learned_from_rewritten_spans(spark):
    rng = random.Random(12)
    texts = list(ODD_TEXTS)
    for k in range(400):
        own = [f"user{k}@mail{k % 9}.example.com", f"{k % 200 + 1}.17.{k % 90}.9", f"+1 ({k % 900 + 100}) 555-{k * 7 % 9000 + 1000}", f"room {k} at noon", f"{k}.{k % 10} percent"]
        texts.append(f"{prose(rng, 20)} {rng.choice(own)} {prose(rng, 20)}")
    docs = documents(spark, texts)
    model = fit_proposals(docs)
    text = "Write to jane.roe (at) mail.example.com or 10[.]20[.]30[.]40, but 12 people met at noon."
    spans = find_spans(text, model)
    assert [s[0] for s in spans] == ["email", "ip"] and not any(s[3] for s in spans)
    assert "jane" not in redact(text, spans) and "12 people met at noon" in redact(text, spans)
    rows = find_personal_data(docs.withColumnRenamed("lang", "Spans"), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.strict] == brute(texts[row.doc_id] or "")
    cleaned = redact_personal_data(docs, model)
    assert cleaned.columns == docs.columns
    for row in cleaned.collect():
        before = texts[row.doc_id]
        assert row.text == (before and redact(before, find_spans(before, model)))
        assert not brute(row.text or "")
    many = " ".join(f"{k % 200 + 1}.17.{k % 90}.9 or {k % 200 + 1}[.]18[.]{k % 90}[.]9" for k in range(100_000))
    began = time.process_time()
    assert len(find_spans(many, model)) == 200_000
    assert time.process_time() - began < 120
    assert find_personal_data(docs.limit(0), fit_proposals(docs.limit(0))).count() == 0


def test_other_forms_are_found_where_they_are_common(spark):
    rng = random.Random(13)
    texts = []
    for k in range(1500):
        strict = [f"user{k}@mail{k % 9}.example.com", f"{k % 200 + 1}.17.{k % 90}.9", f"+49 {k % 90 + 10} {k * 7919 % 9000000 + 1000000}", "4539 1488 0343 6467"]
        other = [f"jane{k} (at) mail.org", f"jo at site{k % 50}.org", f"0049 {k % 90 + 10} {k * 7919 % 9000000 + 1000000}", f"{k % 200 + 1}[.]17[.]{k % 90}[.]9"]
        harmless = [f"{k % 60 + 1960}-0{k % 9 + 1}-1{k % 10}", f"version {k % 9}.{k % 20}.{k}", f"{k * 7919:x}e{k * 104729}b{k}", "4539 1488 0343 6468", "we met at noon. Then"]
        texts.append(f"{prose(rng, 12)} {rng.choice(strict if k % 5 == 0 else other)} {prose(rng, 12)} {rng.choice(harmless)} {prose(rng, 5)}")
    model = fit_proposals(documents(spark, texts))
    for kind, span in [("phone", "0049 30 1234567"), ("email", "jane (at) mail.org"), ("email", "jane at mail.org"), ("email", "jane at mail [dot] org"), ("ip", "10[.]20[.]30[.]40"), ("card", "4539.1488.0343.6467")]:
        assert [(s[0], s[1], s[2]) for s in find_spans(f"then came {span} and more", model)] == [(kind, 10, 10 + len(span))], span
    for span in ["2024-05-17", "version 3.14.1592", "9f86d081884c7d659a2feaa0c55ad015", "4539 1488 0343 6468", "they met at noon. Then", "look at example.com"]:
        assert not find_spans(f"then came {span} and more", model), span
