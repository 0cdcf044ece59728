"""Fingerprints and groups against plain loops over all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from stridelog.llm import simhash


def plain_fingerprint(text, words):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = [t for t in re.split(r"[\x20\x09-\x0D]+", lowered) if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows, max_bits):
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i in range(len(rows))}
    changed = True
    while changed:
        changed = False
        for i, j in combinations(range(len(rows)), 2):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= max_bits and label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return {rows[i][0]: min(rows[j][0] for j in label if label[j] == label[i]) for i in label}


def test_four_positions_always_hold_a_triple():
    triples = simhash.covering_triples()
    assert all(any(set(t) <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprints(spark):
    texts = [None, "", " \n ", "One", "one two\tTHREE", "a b c d e f", "É é x y z", "w " * 3000,
             "\ud800 odd".encode("utf-8", "replace").decode()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.fp % 2**64 for r in df.select("doc_id", simhash.fingerprint(df.text, 4).alias("fp")).collect()}
    assert got == {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}


def test_groups_of_dense_and_sparse_fingerprints(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(250):  # a large cloud of near copies, and chains that leave it
        x = centre
        for b in rng.sample(range(64), rng.randint(0, 7)):
            x ^= 1 << b
        fps.append(x)
    fps = sorted(set(fps))
    signed = [x - 2**64 if x >= 2**63 else x for x in fps]
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    nodes = df.selectExpr("fp node", "fp least")
    links = simhash.near_links(df, 4, block=32)
    got = {r.node: r.least for r in simhash.smallest_reachable(nodes, links).collect()}
    want = plain_groups([(s, f) for s, f in zip(signed, fps)], 4)
    assert got == want


def test_spanning_links_connect_a_chain():
    chain = np.array([0, 0b1111, 0b11111111, 31 << 40], np.int64)
    a, b = simhash.spanning_links(chain, 4)
    assert set(zip(a.tolist(), b.tolist())) == {(0, 15), (0, 255)}


def test_odd_rows(spark):
    rows = [(5, "the same few words here", "x"), (3, "the same few words here", "y"), (3, "the same few words here", "y"),
            (7, None, "z"), (8, "", None), (None, "quite another text than those", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (3, 3), (7, 7), (8, 7), (None, None)], key=str)
    assert simhash.near_duplicates(df.limit(0)).count() == 0
