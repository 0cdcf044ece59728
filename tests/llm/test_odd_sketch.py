from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from stridelog.llm import odd_sketch

SCHEMA = "doc_id long, text string, least string"


def _set(text: str | None, words: int) -> frozenset:
    tokens = (text or "").encode().lower().split()
    if len(tokens) < words:
        return frozenset([tuple(tokens)] if tokens else [])
    return frozenset(zip(*(tokens[i:] for i in range(words))))


def _groups(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    """The smallest reachable id of every text, by comparing all pairs."""
    sets = {i: _set(t, words) for i, t in texts.items()}
    least = {i: i for i in texts}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            least[y] = x
    return {i: root(i) for i in texts}


def _near_copies(seed: int, families: int, copies: int) -> dict[int, str | None]:
    """Made-up texts: families of copies with a few words changed, so that some pairs are just linked and some just not."""
    pick, texts = random.Random(seed), {}
    for _ in range(families):
        base = [f"w{pick.randrange(3000)}" for _ in range(pick.choice([4, 40, 150]))]
        for _ in range(copies):
            words = list(base)
            for _ in range(pick.randrange(0, 1 + len(base) // 20)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(3000)}"
            texts[len(texts)] = " ".join(words)
    return texts


@pytest.mark.parametrize("list_block, group_block", [(4096, 1_000_000), (8, 1500)])
def test_same_groups_as_all_pairs(spark, list_block, group_block):
    texts = _near_copies(1, 8, 45) | {1000: None, 1001: "", 1002: " \t\n", 1003: "One  two", 1004: "one\ntwo", 1005: "ÀB two", 1006: "àb two"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(3)
    rows = odd_sketch.near_duplicates(docs, words=3, percent=85, list_block=list_block, group_block=group_block).collect()
    want = _groups(texts, 3, 85)
    assert len(rows) == len(texts) and len(set(want.values())) > 10
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(_set(t, 3)) for i, t in texts.items()}


def test_odd_rows(spark):
    long_text = " ".join(str(i) for i in range(30_000))
    docs = spark.createDataFrame([(1, "a b c d e f", ""), (1, "q r s t u v", ""), (None, "a b c d e f", ""), (None, "only here it stands", ""),
                                  (None, None, ""), (5, long_text, ""), (6, long_text + " end", ""), (6, long_text + " end", "")], SCHEMA)
    rows = odd_sketch.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [
        (0, 0, 0), (0, 1, 0), (0, 2, 1), (1, 2, 1), (1, 2, 1), (5, 29_996, 5), (6, 29_997, 5), (6, 29_997, 5)]
    assert odd_sketch.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_tell_how_much_sets_share():
    pick = np.random.default_rng(3)
    for share in (0.5, 0.85, 0.95):
        differ = []
        for _ in range(60):
            common = pick.integers(0, 2 ** 63, int(400 * share), np.uint64)
            a, b = (np.concatenate([common, pick.integers(0, 2 ** 63, int(200 * (1 - share)), np.uint64)]) for _ in range(2))
            x, y = (np.frombuffer(odd_sketch.odd_sketch(odd_sketch.minhash(s)), np.uint8) for s in (a, b))
            differ.append(int(np.bitwise_count(x ^ y).sum()))
        flips = 2 * odd_sketch.SAMPLES * (1 - share)
        expected = odd_sketch.SKETCH_BITS / 2 * (1 - np.exp(-2 * flips / odd_sketch.SKETCH_BITS))
        assert abs(np.mean(differ) - expected) < 4
        assert share < 0.85 or max(differ) <= odd_sketch.most_bits(85)
