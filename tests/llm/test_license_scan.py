"""License phrases and notices against plain loops."""

from __future__ import annotations

import math
import random
import re
import textwrap

import pytest

from stridelog.llm.license_scan import NOTICES, PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, label string, score string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    have = words(text)
    places = sorted((label, i) for label, phrase in PHRASES.items() for i in range(len(have))
                    if have[i:i + len(phrase.split())] == phrase.split())
    shares = {}
    for label, notice in NOTICES:
        tokens = set(words(notice))
        length = len(words(notice))
        for place in [words(line) for line in (text or "").split("\n")] + [have[i:i + length] for i in range(len(have))]:
            shared = len(tokens & set(place))
            if shared >= math.ceil(0.85 * len(tokens)):
                shares[label] = max(shares.get(label, 0), shared / len(tokens))
    return len(have), places, sorted(shares), round(max(shares.values(), default=0.0), 9)


def test_matches_plain_loops(spark):
    rng = random.Random(8)
    parts = [n for _, n in NOTICES] + ["CC BY", "cc-by", "ccé by", "All Rights\nReserved", "general public license", "all", "rights", "", "É x1", "the of to"]
    texts = [None, "", " ", "cc", "by cc by cc by", "word " * 20000 + "ALL RIGHTS RESERVED"]
    for _ in range(150):
        w = " ".join(rng.choices(parts, k=rng.randint(1, 4))).split(" ")
        texts.append(rng.choice([" ", "\n", ", "]).join(x for x in w if rng.random() > 0.06))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, sorted(tuple(p) for p in r.places), sorted(r.notices), round(r.score, 9)) for r in scan_licenses(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_notices_wrapped_over_lines(spark):
    texts = {}
    for label, notice in NOTICES:
        for width in (20, 72, 80):
            for before in ("", "Some words that stand before the notice on its first line. "):
                texts[len(texts)] = (label, "Title\n\n" + "\n".join(" * " + x for x in textwrap.wrap(before + notice, width)) + "\n\nText")
    df = spark.createDataFrame([(i, t, "x", "y") for i, (_, t) in texts.items()], SCHEMA)
    found = {r.doc_id: r for r in scan_licenses(df).collect()}
    assert [i for i, (label, _) in texts.items() if label not in found[i].notices or found[i].score < 1] == []


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, NOTICES[0][1], "x", "y"), (1, NOTICES[0][1], "x", "y"), (None, NOTICES[0][1], None, None)], SCHEMA)
    assert [r.notices for r in scan_licenses(df).collect()] == [["apache-2.0"]] * 3
    assert scan_licenses(df.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [7, None])
def test_texts_that_share_an_id_keep_their_own_notices(spark, shared):
    df = spark.createDataFrame([(shared, NOTICES[0][1], "x", "y"), (shared, "nothing here", "x", "y"), (shared, None, "x", "y")], SCHEMA)
    assert sorted((r.notices, r.score) for r in scan_licenses(df).collect()) == [([], 0.0), ([], 0.0), (["apache-2.0"], 1.0)]
