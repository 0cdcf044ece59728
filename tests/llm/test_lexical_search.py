from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from stridelog.llm import lexical_search

DOCS = "doc_id long, text string, score string"
ITEMS = "item_id string, text string, rank string"


def _terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _ranked(docs: list[tuple], query: str | None, k: int) -> list[tuple]:
    """(rank, id, score) of the best documents, by scoring all of them."""
    counts = [(i, Counter(_terms(text))) for i, text, _ in docs]
    number, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scored = []
    for i, c in counts:
        score = 0
        for t in set(_terms(query)) & c.keys():
            weight = math.floor(1000 * math.log((2 * number + 2) / (2 * sum(t in o for _, o in counts) + 1)))
            score += weight * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * number // total)))
        if score > 0:
            scored.append((-score, i is None, i or 0, i))
    return [(rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]


@pytest.mark.parametrize("postings, block_chars", [(1_000_000, 4_000_000), (700, 300)])
def test_same_ranking_as_scoring_every_document(spark, postings, block_chars):
    pick = random.Random(2)
    words = [f"w{int(pick.paretovariate(0.6))}" for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 8, 60, 300]))) for _ in range(150)]
    texts += texts[:40] + ["Één w1-W2\nw3_w4", None, "", "?!", "w1 " * 5000]
    docs = [(i, t, "") for i, t in enumerate(texts)] + [(None, texts[0], ""), (3, texts[3], "")]
    items = [(str(i), " ".join(pick.choices(words, k=pick.choice([2, 15, 50]))), "") for i in range(30)]
    items += [("a", None, ""), ("b", "unheard of", ""), ("c", "één W4 w4", ""), (None, texts[7], "")]
    found = lexical_search.search_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), 10,
                                            postings=postings, block_chars=block_chars).collect()
    for item, text, _ in items:
        assert sorted((r.rank, r.doc_id, r.score) for r in found if r.item_id == item) == _ranked(docs, text, 10), item


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([("x", "a", "")], ITEMS)
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in lexical_search.search_documents(docs, items).collect()] == [("x", 1, 1, _ranked([(1, "a b", "")], "a", 1)[0][2])]
