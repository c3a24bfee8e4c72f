"""Credentials in texts: keyword search first, patterns only where a keyword stands.

One Aho-Corasick pass finds all keywords. A pattern then runs anchored at each
hit, so most text never meets a regular expression. Access tokens that embed a
checksum count only if it is right. Runs of hexadecimal digits have no keyword
and are the one kind matched by pattern alone.

Null and empty texts have no spans. Every input row gives a row, also where
ids repeat or are null.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_fits(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, in base 62."""
    body, value = token[token.index("_") + 1 : -6], 0
    for letter in token[-6:]:
        value = value * 62 + BASE_62.index(letter)
    return value == zlib.crc32(body.encode())


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` that start at a keyword; one that ``accept`` refuses still ends the search up to its end."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        lambda m: len(m[2]) >= 6,
    ),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Rule("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: checksum_fits(m[0])),
)
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: Spans with the same start stand in this order.
KINDS = ("assign", "access", "hex", "checked")
SPANS = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.automaton = ahocorasick.Automaton()
        for rule in rules:
            for word in rule.keywords:
                self.automaton.add_word(word, (len(word), rule))
        self.automaton.make_automaton()

    def scan(self, text: str) -> list[tuple[int, str, int]]:
        """``(start, kind, end)`` of each span in order; ends are exclusive, positions count code points."""
        lower = text.lower()
        if len(lower) != len(text):  # a few letters lower-case to two code points
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        hits = sorted(((end + 1 - size, rule) for end, (size, rule) in self.automaton.iter(lower)), key=lambda hit: hit[0])
        found = [(m.start(), "hex", m.end()) for m in HEX_RUN.finditer(text)]
        past: dict[str, int] = {}
        for start, rule in hits:
            if start >= past.get(rule.kind, 0) and (match := rule.pattern.match(text, start)):
                past[rule.kind] = match.end()
                if rule.accept(match):
                    found.append((start, rule.kind, match.end()))
        return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for every row of ``docs`` (``doc_id``, ``text``)."""
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner()
        for batch in batches:
            found = [[{"kind": kind, "start": start, "end": end} for start, kind, end in scanner.scan(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SPANS)
