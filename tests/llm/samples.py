"""Rows made up for the tests: pronounceable nonsense with repeats, odd spacing, nulls and empty texts."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("aeinorst", k=rng.randint(1, 7))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """So many words with capitals, punctuation, line ends and letters beyond ASCII."""
    text = ""
    for word in words(rng, count):
        text += rng.choice([word] * 8 + [word.capitalize(), word + "é", "Ü" + word]) + rng.choice([" "] * 9 + [", ", ".\n", "\t", "  ", " # "])
    return text


ODD_TEXTS = [None, "", " \n\t ", "one", "Ünï\u00a0code \u2028 ß", "a " * 400, "x" * 5000, "same line here now\n" * 6, "1.2.3.4 | $ <b>"]


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, "en", sources[i % len(sources)], len(text or "")) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
