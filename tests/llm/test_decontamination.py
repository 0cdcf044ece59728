"""Benchmark passages against a search at every word."""

from __future__ import annotations

import random
import re

from stridelog.llm.decontamination import find_contamination

SCHEMA = "doc_id long, text string, items string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, size):
    have, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i:i + size]
            for at in range(len(have) - len(window) + 1):
                if have[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def test_matches_a_full_search(spark):
    rng = random.Random(2)
    text = lambda n: "".join(rng.choice("abcdé") + rng.choice(" ,\n") for _ in range(n))
    items = [(i, text(rng.randint(0, 14))) for i in range(30)] + [(30, None), (31, "A a, A a A"), (2, "b-b_b b")]
    docs = [(i, text(rng.randint(0, 90)) + rng.choice(items[:30])[1].upper(), "x") for i in range(60)]
    docs += [(60, None, "x"), (61, "", "x"), (62, "a b " * 20000, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for shingle in (1, 2, 5):
        got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"])
               for r in find_contamination(spark.createDataFrame(docs, SCHEMA), benchmark, 5, shingle).collect()}
        assert got == {i: plain(t, items, 5) for i, t, _ in docs}


def test_letters_beyond_ascii_are_told_apart_by_case_and_context(spark):
    items = [(1, "ΟΔΟΣ b c"), (2, "É d e"), (3, "İ k\u212a f")]
    docs = [(1, "x ΟΔΟΣ.B C", "x"), (2, "é d e", "x"), (3, "É D e", "x"), (4, "οδος b c", "x"), (5, "İ K\u212a F", "x"), (6, "İ kk f", "x")]
    found = find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r["items"] for r in found.collect()} == {i: plain(t, items, 10)[2] for i, t, _ in docs}


def test_items_that_share_their_windows_are_all_listed(spark):
    shared = " ".join(f"w{i}" for i in range(25))
    items = [(i, f"{shared} own{i}") for i in range(300)]
    docs = [(i, f"{i} {shared} own{i} {shared}", "x") for i in range(40)]
    found = find_contamination(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: ([tuple(s) for s in r.spans], len(r["items"])) for r in found.collect()}
    assert got == {i: ([(1, 52)], 300) for i in range(40)}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", None), (2, "c", "x")], SCHEMA)
    benchmark = spark.createDataFrame([(None, "a b c"), (7, "c"), (7, "c")], "item_id long, text string")
    got = sorted(((r.doc_id, len(r.spans), r["items"]) for r in find_contamination(docs, benchmark).collect()), key=str)
    assert got == sorted([(1, 1, ["7"]), (1, 1, ["7"]), (None, 1, ["7"]), (2, 1, ["7"])], key=str)
    assert [len(r.spans) for r in find_contamination(docs, benchmark.limit(0)).collect()] == [0] * 4
    assert find_contamination(docs.limit(0), benchmark).count() == 0
