"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns find what is written in the usual forms; these spans always
count.  For other forms (``jane (at) mail dot org``, ``1[.]2[.]3[.]4``, numbers
without a plus or with unusual separators) loose patterns propose spans, which
may overlap, and boosted trees judge each by its format and the words before it.  Of
overlapping proposals with a high enough calibrated score the best is taken.

The trees need no labelled data: they learn from a bounded sample of documents,
in which strict spans are rewritten in other forms as examples of personal
data.  Examples of harmless text are proposals that can't be personal data by
their form (failed check sums, hex strings, dates, versions, ends of
sentences), found in the documents or made from the strict spans; these never count.  Any
other proposal may be personal data and is not learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from scrapelake.llm.trees import FOLDS, CalibratedTrees, fit_calibrated
from scrapelake.llm.words import with_text_columns
from scrapelake.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
# Documents that the trees learn from, and the score from which a proposal counts.
MOST_ROWS, LEAST_SCORE = 20_000, 0.9

SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("strict", BooleanType())])
SPANS_FIELD = StructField("spans", ArrayType(SPAN))

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin within a run of digits whose start has failed, so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?(?:[\[(] ?at ?[\])]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?dot ?[\])]| dot ) ?[A-Za-z0-9-]{2,63}){1,4}", re.IGNORECASE),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[\[(]\.[\])] ?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,2}[0-9]{2,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\(?0?[0-9]{1,4}\)?[ ./-]{0,2}){2,5}[0-9]{2,4}(?![0-9])"),
}
# Words that announce personal data, by kind.
_CUES = {
    "email": re.compile(r"mail|contact|write|schreib|escrib|courriel|correo", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|address|adresse", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta|iban|account|konto", re.IGNORECASE),
    "phone": re.compile(r"phone|\btel|call|mobil|fax|anruf|appel|llam", re.IGNORECASE),
}
_AT, _DOT = (" (at) ", " at ", "[at]", "(at)", " [at] "), (".", " dot ", "[dot]", " (dot) ")
_REWRITES = {
    "ip": [(".", "[.]"), (".", "(.)")],
    "card": [("", "."), ("", "/"), ("", "  ")],
    "phone": [("+", "00"), ("+", ""), ("+", "0")],
}
# Forms that are no personal data, whatever stands around them.
_DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([-/. ]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])|(?:0?[1-9]|[12][0-9]|3[01])([-/.])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?![0-9])")
_VERSION = re.compile(r"(?:\bv|version|release)[ .:]{0,2}$", re.IGNORECASE)
_HEX_BEFORE, _HEX_AFTER = re.compile(r"[0-9A-Fa-f]*$"), re.compile(r"[0-9A-Fa-f]*")
_SENTENCE_END = re.compile(r"\. ")
# Words before "at" that lead to a site, not to a person.
_TO_SITE = ("look", "available", "online", "found", "hosted", "more", "visit us", "read")
_SITE = re.compile(rf"(?:{'|'.join(w.split()[-1] for w in _TO_SITE)}) at ", re.IGNORECASE)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        # What stands between the last match or sign and this one; only its end can be the local part.
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in the usual forms, by kind, then place; those of one kind don't overlap."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            if match.end() - match.start() >= least and least <= len(digits := _digits(match[0])) <= most and (kind == "phone" or passes_luhn(digits)):
                spans.append((kind, *match.span()))
    return spans


class _Taken:
    """Which characters of a text lie in spans, so that a new span is tested by its own length alone."""

    def __init__(self, text: str, spans: list[tuple[str, int, int]]):
        self._marks = bytearray(len(text))
        for _, start, end in spans:
            self.add(start, end)

    def add(self, start: int, end: int) -> None:
        self._marks[start:end] = b"\1" * (end - start)

    def overlaps(self, start: int, end: int) -> bool:
        return self._marks.find(1, start, end) >= 0


def proposals(text: str, strict: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans in other forms that may be personal data, apart from strict ones."""
    found, taken = [], _Taken(text, strict)
    for kind, pattern in _LOOSE.items():
        if kind == "email":
            # Every match has one of these, and looking for them takes far less time than the pattern.
            lower = text.lower()
            if not any(at in lower for at in (" at ", "(at", "[at", "( at", "[ at")):
                continue
        elif kind == "ip" and "." not in text:
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if not taken.overlaps(*m.span())]
    return found


def _in_hex(text: str, start: int, end: int) -> bool:
    """Whether the span is part of a longer string of hex digits."""
    before = _HEX_BEFORE.search(text[max(0, start - 16) : start])[0]
    around = before + _HEX_AFTER.match(text[end : end + 16])[0]
    return end - start + len(around) >= 12 and any(c.isalpha() for c in around)


def is_harmless(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a proposal can't be personal data of its kind by its form alone."""
    span = text[start:end]
    if kind == "email":
        return bool(_SENTENCE_END.search(span) or _SITE.match(span))
    digits = _digits(span)
    if kind == "ip":
        return any(int(g) > 255 for g in re.findall("[0-9]+", span))
    if _in_hex(text, start, end) or _DATE.match(span) or _VERSION.search(text[max(0, start - 12) : start]):
        return True
    return not 7 <= len(digits) <= 15 if kind == "phone" else not (12 <= len(digits) <= 19 and passes_luhn(digits))


def describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context features of a proposal."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    # Names in addresses may have any letters and digits, so these say nothing there.
    digits = "" if kind == "email" else _digits(span)
    groups = re.findall("[0-9]+", span) if digits else [""]
    signs = {c for c in span if not c.isalnum()}
    return [
        *(float(kind == k) for k in KINDS),
        *(float(bool(_CUES[k].search(before))) for k in KINDS),
        len(digits),
        len(groups),
        max(map(len, groups)),
        min(map(len, groups)),
        len(signs) if digits else 0,
        sum(not c.isalnum() for c in span) if digits else 0,
        float(span[:2] == "00"),
        float(span[:1] == "0"),
        float("(" in span or "[" in span),
        float(len(digits) >= 12 and passes_luhn(digits)),
        float(all(g and int(g[:6]) <= 255 for g in groups)),
        float(" dot " in span.lower()),
        float(bool(_SENTENCE_END.search(span))),
        float(bool(_SITE.match(span))),
        float(bool(_DATE.match(span))),
        float(bool(_VERSION.search(before))),
        float(_in_hex(text, start, end)),
    ]


def _rewrites(kind: str, span: str) -> list[str]:
    """A strict span in all other forms."""
    if kind == "email":
        return [span.replace(".", dot).replace("@", at) for at in _AT for dot in _DOT]
    if kind == "card":
        digits = _digits(span)
        return [new.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for _, new in _REWRITES[kind]]
    if kind == "phone":
        # Countries group digits in their own ways, and a corpus may have the strict form of one only.
        digits = _digits(span)
        spans = [span, *(f"+{sign.join((digits[:2], digits[2:4], *rest))}" for sign in " -/" for rest in ([digits[4:]], [digits[4:7], digits[7:]]))]
        return [*(s.replace(old, new) for s in spans for old, new in _REWRITES[kind]), *(f"0{digits[2:4]}{sign}{digits[4:]}" for sign in " -/")]
    return [span.replace(old, new) for old, new in _REWRITES[kind]]


def _harmless_forms(kind: str, span: str) -> list[str]:
    """Harmless texts made from a strict span: sites, ends of sentences, failed check sums, versions, dates and hex strings."""
    choice, digits = sum(map(ord, span)), _digits(span)
    if kind == "email":
        name, site = span.split("@")
        return [*(f"{word} at {site}" for word in _TO_SITE), *(f"{name} at {part}. {name}" for part in site.split(".") if len(name) > 1)]
    if kind == "card":
        digits = digits[:-1] + str((int(digits[-1]) + 1 + choice % 9) % 10)
        return [sign.join(digits[i : i + 4] for i in range(0, len(digits), 4)) for sign in ("", " ", "-", ".", "/")]
    if kind == "ip":
        return [f"{word}{'.'.join(span.split('.')[:count])}.{choice}" for word in ("version ", "v") for count in (1, 2)]
    year, month, day = 1950 + choice % 100, 1 + choice % 12, 1 + choice % 28
    return [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}{month:02}{day:02}", f"{digits}{choice:x}e{digits}b"]


def examples(text: str) -> Iterator[tuple[float, list[float]]]:
    """Labelled proposals from one text: strict spans in other forms, and what is harmless by its form."""
    strict = strict_spans(text)
    for kind, start, end in proposals(text, strict):
        if is_harmless(text, kind, start, end):
            yield 0.0, describe(text, kind, start, end)
    for kind, start, end in strict:
        before, after = text[max(0, start - 60) : start], text[end : end + 60]
        at = len(before)
        for changed in _rewrites(kind, text[start:end]):
            around = before + changed + after
            for k, a, b in proposals(around, []):
                if k == kind and a < at + len(changed) and at < b:
                    yield float(a >= at - 1 and b <= at + len(changed) + 1), describe(around, k, a, b)
        for changed in _harmless_forms(kind, text[start:end]):
            around = before + changed + after
            for k, a, b in proposals(around, strict_spans(around)):
                if a < at + len(changed) and at < b and is_harmless(around, k, a, b):
                    yield 0.0, describe(around, k, a, b)


def fit_proposals(docs: DataFrame, text: str = "text", most_rows: int = MOST_ROWS) -> CalibratedTrees:
    """Learn to judge proposals from at most ``most_rows`` different texts, picked by their hashes."""
    spark = docs.sparkSession
    order = F.xxhash64("text")
    hashes = docs.select(F.col(text).alias("text")).where("text IS NOT NULL AND text RLIKE '[0-9@]'").select(order.alias("order")).distinct()
    last = hashes.orderBy("order").limit(most_rows).agg(F.max("order")).first()[0]
    sample = docs.select(F.col(text).alias("text")).where(order <= F.lit(last)).where("text RLIKE '[0-9@]'").dropDuplicates(["text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for t in batch.column(0) for e in examples(t.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([e[0] for e in found], pa.float64()), pa.array([e[1] for e in found], pa.list_(pa.float64()))], names=["label", "features"])

    rows = materialize(spark, sample.mapInArrow(run, "label double, features array<double>"), "span-examples")
    # Many examples are equal: they travel once, with their number as weight.
    found = rows.groupBy("label", "features").agg(F.count("*").alias("weight")).toArrow()
    width = len(describe("", KINDS[0], 0, 0))
    features = np.array(found["features"].combine_chunks().flatten(), float).reshape(-1, width)
    labels, weights = np.array(found["label"], float), np.array(found["weight"], float)
    # Copies share a weight and lie in different folds, so calibration holds out a part of the equal examples, not all.
    known = np.lexsort((*features.T, labels))
    copies = np.minimum(weights, FOLDS).astype(int)
    known = np.repeat(known, copies[known])
    return fit_calibrated(features[known], labels[known], (weights / copies)[known], level=True)


def find_spans(text: str, model: CalibratedTrees | None, least_score: float = LEAST_SCORE) -> list[tuple[str, int, int, bool]]:
    """All personal data of a text as ``kind, start, end, strict``, by kind, then place."""
    strict = strict_spans(text)
    spans = [(*span, True) for span in strict]
    loose = [p for p in proposals(text, strict) if not is_harmless(text, *p)] if model else []
    if loose:
        scores = model.scores(np.array([describe(text, *span) for span in loose], float))
        taken = _Taken(text, [])
        for k in np.argsort(-scores, kind="stable"):
            if scores[k] >= least_score and not taken.overlaps(*loose[k][1:]):
                taken.add(*loose[k][1:])
                spans.append((*loose[k], False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:3]))


def find_personal_data(docs: DataFrame, model: CalibratedTrees | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``spans``: kind, start and end in code points, and whether the form is a strict one; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = SPAN.names
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())]))

    def find(column: pa.Array) -> list[pa.Array]:
        spans = [[dict(zip(names, s, strict=True)) for s in find_spans(t.as_py() or "", shared.value)] for t in column]
        return [pa.array(spans, kind)]

    return with_text_columns(docs, [SPANS_FIELD], find, text, keep)


def redact_personal_data(docs: DataFrame, model: CalibratedTrees | None, text: str = "text") -> DataFrame:
    """The documents with all personal data in their texts replaced by its kind; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(column: pa.Array) -> list[pa.Array]:
        texts = column.to_pylist()
        return [pa.array([t and redact(t, find_spans(t, shared.value)) for t in texts], pa.string())]

    columns = [F.col(f"`{c}`") for c in docs.columns]
    return with_text_columns(docs, [StructField(text, StringType())], clean, text).select(*columns)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span, or run of overlapping ones, replaced by its first kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
