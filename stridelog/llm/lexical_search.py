"""Ranked search for the documents that match a query text best.

A document's score is the sum of its terms' impacts, in whole numbers.  The
documents of a task are searched through the posting lists of the queries' terms.
A sparse table over each list gives the largest impact between any two places at
once, and the sum of these over a query's terms bounds the score of every
document in an interval.  The search is best first: the interval with the highest
bound is split at its document of largest impact, which is scored, and both sides
get their own bounds.  It ends when no interval can hold a better document than
those already found.

Queries are read in blocks of bounded size, each of which meets every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

# Characters of query text that are searched for at a time, and postings held by a task.
BLOCK_CHARS = 4_000_000
SHARD_POSTINGS = 1_000_000
# Intervals that are split at a time.
WAVE = 64

# Maps A-Z to a-z and everything that is no word character to a space.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass(frozen=True)
class CorpusCounts:
    """Documents with a term, terms with repeats, and the documents that hold each term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding[term] + 1)))

    def impacts(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Impact of a term that stands ``times`` times in a document of ``length`` terms, before its weight."""
        norm = 10 + 90 * length * self.documents // self.terms
        return 1_000_000_000 * times // (1000 * times + 8 * norm)


class PostingLists:
    """Posting lists of some documents, side by side and each by document number,
    with a sparse table that finds the place of the largest impact in any range."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, size: int):
        order = np.lexsort((docs, terms))
        self.size, self.docs, self.impacts = size, docs[order], np.append(impacts[order], 0)
        self.keys = terms[order] * size + self.docs
        places = np.arange(len(docs), dtype=np.int32)
        longest = int(np.bincount(terms).max(initial=1))
        levels = [places]
        for step in (1 << i for i in range(longest.bit_length() - 1)):
            left, right = levels[-1], np.append(levels[-1][step:], places[-step:])
            levels.append(np.where(self.impacts[left] >= self.impacts[right], left, right))
        self.table = np.array(levels)

    def largest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places of the largest impacts in [start, end), the first of equal ones; -1 where empty."""
        length = end - start
        level = np.frexp(np.maximum(length, 1))[1] - 1
        first = np.minimum(start, len(self.docs) - 1)
        left, right = self.table[level, first], self.table[level, np.maximum(end - (1 << level), 0)]
        return np.where(length > 0, np.where(self.impacts[left] >= self.impacts[right], left, right), -1)

    def find(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, terms * self.size + docs)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` documents with the highest scores above 0, as (score, document);
        of equal ones those with the lowest numbers."""
        def described(start: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
            """Intervals of posting lists with their bounds and the documents to split them at."""
            at = self.largest(start, end)
            parts = weights * self.impacts[at]
            split = self.docs[at[np.arange(len(at)), parts.argmax(axis=1)]]
            return start, end, first, parts.sum(axis=1), split
        found: list[tuple[int, int]] = []
        least, last = 0, self.size  # the worst document among the k best
        ranges = (self.find(terms, np.array([d]))[None, :] for d in (0, self.size))
        held = described(*ranges, np.array([0]))
        while True:
            start, end, first, bound, split = held
            can = (bound > least) | ((bound == least) & (bound > 0) & (first < last))
            if not can.any():
                return [(-s, d) for s, d in found]
            held = tuple(part[can] for part in held)
            start, end, first, bound, split = held
            now = np.argpartition(-bound, WAVE)[:WAVE] if len(bound) > WAVE else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[now] = False
            split = split[now]
            at = self.find(terms, split[:, None])
            has = (at < end[now])
            has &= self.docs[np.minimum(at, len(self.docs) - 1)] == split[:, None]
            scores = (weights * self.impacts[at] * has).sum(axis=1)
            found = sorted(found + [(-int(s), int(d)) for s, d in zip(scores, split)])[:k]
            if len(found) == k:
                least, last = -found[-1][0], found[-1][1]
            halves = described(np.concatenate([start[now], at + has]), np.concatenate([at, end[now]]), np.concatenate([first[now], split + 1]))
            held = tuple(np.concatenate([old[rest], new]) for old, new in zip(held, halves))


@dataclass
class _Shard:
    """Documents whose posting lists are being gathered."""

    ids: list = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    docs: list[int] = field(default_factory=list)
    terms: list[int] = field(default_factory=list)
    times: list[int] = field(default_factory=list)

    def add(self, doc, words: list[bytes], numbers: dict[bytes, int]) -> None:
        counts = Counter(words)
        known = counts.keys() & numbers.keys()
        if known:
            self.docs += [len(self.ids)] * len(known)
            self.terms += map(numbers.__getitem__, known)
            self.times += map(counts.__getitem__, known)
            self.ids.append(doc)
            self.lengths.append(len(words))

    def lists(self, counts: CorpusCounts) -> tuple[PostingLists, list]:
        """Posting lists with documents numbered by id, nulls last, and the ids."""
        order = sorted(range(len(self.ids)), key=lambda i: (self.ids[i] is None, self.ids[i]))
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        docs = np.array(self.docs)
        impacts = counts.impacts(np.array(self.times), np.array(self.lengths)[docs])
        return PostingLists(np.array(self.terms), number[docs], impacts, len(order)), [self.ids[i] for i in order]


def _counts(texts: DataFrame, vocabulary: frozenset[bytes]) -> CorpusCounts:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                documents, terms = documents + bool(words), terms + len(words)
                holding.update(vocabulary.intersection(words))
        names = [*holding, None]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array([*holding.values(), documents]),
                                          pa.array([0] * len(holding) + [terms])], ["term", "documents", "terms"])
    rows = texts.select("text").mapInArrow(count, "term binary, documents long, terms long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).collect()
    holding = {r.term and bytes(r.term): r.documents for r in rows}
    return CorpusCounts(holding.pop(None, 0), sum(r.terms for r in rows), holding)


def _search(texts: DataFrame, queries: list[tuple[int, list[bytes]]], k: int, postings: int) -> DataFrame:
    """(query, doc, score): candidates of each task for the numbered queries."""
    counts = _counts(texts, frozenset(t for _, terms in queries for t in terms))
    numbers = {t: i for i, t in enumerate(sorted(counts.holding))}
    weighted = []
    for query, terms in queries:
        known = [t for t in terms if t in numbers]
        if known:
            weighted.append((query, np.array([numbers[t] for t in known]), np.array([counts.weight(t) for t in known])))
    sent = texts.sparkSession.sparkContext.broadcast((numbers, weighted, CorpusCounts(counts.documents, counts.terms, {})))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, weighted, counts = sent.value

        def results(shard: _Shard, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            lists, ids = shard.lists(counts)
            found = [(query, ids[doc], score) for query, terms, weights in weighted for score, doc in lists.best(terms, weights, k)]
            if found:
                query, doc, score = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(doc, kind), pa.array(score, pa.int64())], ["query", "doc", "score"])
        shard, kind = _Shard(), None
        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(*batch.columns):
                shard.add(doc.as_py(), words_of(text.as_py()), numbers)
                if len(shard.docs) >= postings:
                    yield from results(shard, kind)
                    shard = _Shard()
        if shard.ids:
            yield from results(shard, kind)
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(search, f"query long, doc {kind}, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     query_col: str = "item_id", query_text_col: str = "text", block_chars: int = BLOCK_CHARS,
                     postings: int = SHARD_POSTINGS) -> DataFrame:
    """(``query_col``, rank, ``id_col``, score): the ``k`` documents with the highest
    scores above 0 for each row of ``queries``, ranked from 1; of equal scores the
    smallest id comes first, and null ids last.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z read as
    a-z; a query's terms count once.  Null texts have none, and queries that match
    nothing have no rows.  Repeated rows are ranked each for itself, on both sides."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("id"), F.col(query_text_col).alias("text"))
    total = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        part = _search(texts, [(i, sorted(set(words_of(r.text)))) for i, r in enumerate(rows)], k, postings)
        names = docs.sparkSession.createDataFrame([(i, r.id) for i, r in enumerate(rows)], f"query long, id {asked.schema['id'].dataType.simpleString()}")
        first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        best = part.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k).join(names, "query")
        best = best.select(F.col("id").alias(query_col), "rank", F.col("doc").alias(id_col), "score")
        found = best if found is None else found.unionByName(best)
    return found
