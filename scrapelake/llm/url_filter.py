"""Allowing or blocking web pages by rules on host and path.

Rules lie in one trie: first the labels of the host from the right
(``example.com`` is ``com``, ``example``), then the segments of the path.  A
page walks down as far as its own labels and segments lead, and the longest
rule on the way decides.  The trie is broadcast; pages are judged where they
are, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from scrapelake.llm.words import with_text_columns

ALLOW, BLOCK = "allow", "block"
# Characters of rules in one broadcast trie; a longer list is spread over several, asked one after the other.
TRIE_CHARS = 20_000_000

VERDICT_FIELDS = [
    StructField("host", StringType()),
    StructField("path", StringType()),
    StructField("rule", StringType()),
    StructField("verdict", StringType()),
]

_LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


@dataclass
class Node:
    """Where a host label or path segment leads: deeper nodes, and the rules that end here.

    ``hosts`` continues the host, ``segments`` the path.  ``ends`` maps the
    beginning of the next segment to the rules that ask for just that.
    """

    hosts: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path of a URL; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    stop = min((i for i in map(rest.find, "?#") if i >= 0), default=len(rest))
    host, slash, path = rest[:stop].partition("/")
    return host.translate(_LOWER), slash + path


def build_trie(rules: Iterable[tuple[str, str]]) -> Node:
    """A trie of ``(rule, verdict)``; a rule is a host, then from its first slash on the start of a path.

    Of equal rules with different verdicts, block wins.
    """
    root = Node()
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.hosts.setdefault(label, Node())
        *segments, rest = (slash + path).split("/")
        for segment in segments:
            node = node.segments.setdefault(segment, Node())
        if node.ends.get(rest, (rule, ALLOW))[1] == ALLOW:
            node.ends[rest] = rule, verdict
    return root


def longest_rule(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule that fits a page; of two equally long ones that with more host labels."""
    best: tuple[str, str] | None = None
    segments = path.split("/")
    node = root
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        step: Node | None = node
        for segment in segments:
            for start, rule in step.ends.items() if len(step.ends) <= len(segment) else _starts(step.ends, segment):
                if segment.startswith(start) and (best is None or len(rule[0]) >= len(best[0])):
                    best = rule
            step = step.segments.get(segment)
            if step is None:
                break
    return best


def _starts(ends: dict[str, tuple[str, str]], segment: str) -> Iterable[tuple[str, tuple[str, str]]]:
    """The entries of ``ends`` whose key begins ``segment``."""
    return ((segment[:n], ends[segment[:n]]) for n in range(len(segment) + 1) if segment[:n] in ends)


def _tries(rules: Iterable[tuple[str, str]], most_chars: int) -> list[Node]:
    blocks: list[list[tuple[str, str]]] = [[]]
    room = most_chars
    for rule, verdict in rules:
        if len(rule) > room and blocks[-1]:
            blocks.append([])
            room = most_chars
        blocks[-1].append((rule, verdict))
        room -= len(rule)
    return [build_trie(block) for block in blocks]


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]],
    url: str = "url",
    default: str = ALLOW,
    keep: list[str] | None = None,
    trie_chars: int = TRIE_CHARS,
) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` (null if none fits) and the ``verdict``.

    A rule fits its host and all subdomains where the page's path starts with
    the rule's.  Pages that no rule fits, also those without a URL, get
    ``default``.
    """
    context = pages.sparkSession.sparkContext
    tries = [context.broadcast(trie) for trie in _tries(rules, trie_chars)]

    def judge(urls: pa.Array) -> list[pa.Array]:
        rows = []
        for value in urls.to_pylist():
            host, path = split_url(value)
            fitting = [rule for trie in tries if (rule := longest_rule(trie.value, host, path))]
            rule, verdict = max(fitting, key=lambda r: (len(r[0]), r[0].partition("/")[0].count("."), r[1] == BLOCK), default=(None, default))
            rows.append((host, path, rule, verdict))
        return [pa.array(column, pa.string()) for column in zip(*rows)] if rows else [pa.array([], pa.string())] * 4

    return with_text_columns(pages, VERDICT_FIELDS, judge, text=url, keep=keep)
