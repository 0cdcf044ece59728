"""Secrets in source, configuration and prose.

Two scans work on each text.  Fixed patterns find credential assignments,
access key ids and long hexadecimal strings.  An assignment-aware lexer reads
``name = literal`` and ``name: literal`` pairs as programs, JSON, YAML, INI and
shell files write them, follows names that stand for earlier literals, joins
literals added with ``+``, and scores each value by how sensitive its target's
name is and how much the literal looks like a generated secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

KINDS = ("assign", "access", "hex", "literal")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_TRIPLE = "|".join(rf"{q}(?:(?!{q})(?:[^\\]|\\.)){{0,4000}}+{q}" for q in ('"""', "'''"))
_VALUE = rf"""(?:{_TRIPLE}|"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^\s"'`,;(){{}}\[\]+]+)"""
# A type between a name and its value, as in "name: str = value".
_TYPE = r"(?:[ \t]*:[ \t]*[A-Za-z_][\w.]*+(?:[<\[][\w., |<>\[\]]{0,80}[>\]])?(?=[ \t]*=(?!=)))?"
_PAIR = re.compile(rf"""(?<![\w$.-])["']?([A-Za-z_][\w.-]*)["']?\]?{_TYPE}[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*({_VALUE}(?:[ \t]*\+[ \t]*{_VALUE})*)""", re.ASCII | re.DOTALL)
_ONE_VALUE = re.compile(_VALUE, re.ASCII | re.DOTALL)
# Settings in markup name their target in one attribute and hold its value in the next.
_ATTRIBUTES = re.compile(r"""\b(?:key|name)\s*=\s*["']([\w.:-]+)["']\s+value\s*=\s*("[^"<>]*"|'[^'<>]*')""", re.ASCII)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How strongly a word in a target's name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 0.9,
             "credential": 0.9, "credentials": 0.9, "private": 0.7, "auth": 0.6, "bearer": 0.9, "access": 0.4, "api": 0.4,
             "key": 0.5, "signing": 0.4, "session": 0.3, "salt": 0.5}
# Words of values that stand in for a secret.
PLACEHOLDERS = re.compile(r"(?i)example|changeme|placeholder|your[_-]|dummy|xxxx|\*\*\*|^\$|^<|^%|^none$|^null$|^true$|^false$")
LEAST_LENGTH = 8
THRESHOLD = 0.5


def name_weight(name: str) -> float:
    """Sensitivity of a target's name from 0 to 1: its words' weights added up, 1 at most."""
    return min(1.0, sum(SENSITIVE.get(w.lower(), 0.0) for w in set(_NAME_PARTS.findall(name))))


def literal_strength(counts: Counter) -> float:
    """How much a literal looks generated, from 0 to 1: the entropy of its characters,
    given by how often each occurs, in bits over 3.5."""
    size = counts.total()
    if size < LEAST_LENGTH:
        return 0.0
    return min(1.0, -sum(n / size * math.log2(n / size) for n in counts.values()) / 3.5)


class _Value:
    """What a name stands for: literals, as places in the text, and earlier values.
    The characters are counted once, when a sensitive name asks for them."""

    __slots__ = ("parts", "counts", "is_placeholder", "is_reported")

    def __init__(self, parts: list[tuple[int, int] | _Value]):
        self.parts, self.counts, self.is_placeholder, self.is_reported = parts, None, False, False

    def strength(self, text: str) -> float:
        open_ = [self]
        while open_:
            value = open_[-1]
            earlier = [p for p in value.parts if isinstance(p, _Value) and p.counts is None]
            if value.counts is None and earlier:
                open_ += earlier
                continue
            open_.pop()
            if value.counts is None:
                value.counts = Counter()
                for p in value.parts:
                    literal = "" if isinstance(p, _Value) else text[p[0]:p[1]]
                    value.counts.update(p.counts if isinstance(p, _Value) else literal)
                    value.is_placeholder |= p.is_placeholder if isinstance(p, _Value) else bool(PLACEHOLDERS.search(literal))
        return 0.0 if self.is_placeholder else literal_strength(self.counts)

    def report(self) -> list[Span]:
        """The literals' places, without those already reported."""
        spans, open_ = [], [self]
        while open_:
            value = open_.pop()
            if not value.is_reported:
                value.is_reported = True
                open_ += [p for p in value.parts if isinstance(p, _Value)]
                spans += [Span("literal", *p) for p in value.parts if not isinstance(p, _Value)]
        return spans


def _assigned_literals(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or over other names."""
    constants: dict[str, _Value] = {}
    found = set()

    def judge(name: str, value: _Value) -> None:
        weight = name_weight(name)
        if weight and weight * value.strength(text) >= THRESHOLD:
            found.update(value.report())
    for pair in _PAIR.finditer(text):
        parts = []
        for value in _ONE_VALUE.finditer(text, pair.start(2), pair.end(2)):
            quotes = (3 if value[0][:3] in ('"""', "'''") and len(value[0]) >= 6 else 1) if value[0][0] in "\"'" else 0
            known = None if quotes else constants.get(value[0])
            parts.append(known or (value.start() + quotes, value.end() - quotes))
        constants[pair[1]] = _Value(parts)
        judge(pair[1], constants[pair[1]])
    for pair in _ATTRIBUTES.finditer(text) if "value" in text else ():
        judge(pair[1], _Value([(pair.start(2) + 1, pair.end(2) - 1)]))
    return list(found)


def find_secrets(text: str | None) -> list[Span]:
    """Spans of secrets in order of start, then kind as in ``KINDS``; positions
    are code points, ends exclusive.  Null and empty texts have none."""
    text = text or ""
    spans = [Span("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [Span("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        spans += [Span("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= LEAST_LENGTH]
        spans += _assigned_literals(text)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def secret_spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [s._asdict() for s in find_secrets(t)])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``secrets``, the spans found."""
    spans = F.pandas_udf(secret_spans, "array<struct<kind: string, start: int, end: int>>")
    return docs.select(id_col, spans(F.col(text_col)).alias("secrets"))
