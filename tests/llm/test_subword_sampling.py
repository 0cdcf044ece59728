"""Sampled segmentations: exact round trips, and their distribution against all paths."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stridelog.llm import subword_sampling as ss


def all_paths(text, vocab):
    """Every segmentation of a text of plain characters, with its probability."""
    pieces = {}
    for node, piece in enumerate(vocab.piece):
        if piece >= 0:
            pieces[vocab.bytes_of[piece].decode()] = (int(piece), vocab.weight[node])
    text, done = " " + text, {0: {(): 0.0}}
    for end in range(1, len(text) + 1):
        done[end] = {p + (pieces[text[a:end]][0],): w + pieces[text[a:end]][1]
                     for a in range(end) if text[a:end] in pieces for p, w in done[a].items()}
    total = sum(map(math.exp, done[len(text)].values()))
    return {p: math.exp(w) / total for p, w in done[len(text)].items()}


def test_distribution():
    vocab, text, n = ss.vocabulary(ss.default_model()), "cat sat", 6000
    want = all_paths(text, vocab)
    runs = ss.sample_texts([text] * n, np.arange(n, dtype=np.int64) * 977, vocab, 3)
    firsts, weight = {}, 0.0
    for run in runs:
        keys = [tuple(ids.tolist()) for ids, _, _ in run]
        assert len(set(keys)) == 3 and set(keys) <= set(want)
        assert all(abs(math.exp(p) - want[k]) < 1e-9 for k, (_, p, _) in zip(keys, run))
        firsts[keys[0]] = firsts.get(keys[0], 0) + 1
        weight += sum(math.exp(p - q) for _, p, q in run)
    for path, p in want.items():
        assert abs(firsts.get(path, 0) / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-3
    # Weighting every path by its inclusion probability gives all of the distribution back.
    assert abs(weight / n - 1) < 0.05


def test_short_texts_return_all_paths():
    vocab = ss.vocabulary(ss.default_model())
    (run,) = ss.sample_texts(["ab"], np.array([5]), vocab, 50)
    assert {tuple(i.tolist()) for i, _, _ in run} == set(all_paths("ab", vocab)) and all(q == 0 for _, _, q in run)


def test_round_trip_does_not_depend_on_partitions(spark):
    texts = [None, "", " ", "  two  spaces ", "a\nb\n\n", "▁ literal ▁▁", "日本語 𝒳 é́ \x00\t", "word" * 3000, "The cat sat. " * 2000, "x"]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "no key", 7), (9, "x", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sample int")
    one = ss.encode_samples(df.coalesce(1)).withColumn("back", ss.decode(F.col("pieces")))
    assert one.filter("not is_exact").isEmpty()
    got = [tuple(r) for r in one.collect()]
    assert {(r[0], r[-1]) for r in got} == {(i, t or "") for i, t, _ in rows}
    assert sorted(map(str, got)) == sorted(str(tuple(r)) for r in ss.encode_samples(df.repartition(5)).withColumn("back", ss.decode(F.col("pieces"))).collect())
    assert ss.encode_samples(df.limit(0)).count() == 0


def test_words_of_many_texts_are_prepared_once(monkeypatch):
    vocab, prepared = ss.vocabulary(ss.default_model()), []

    class Recorded(ss.Lattice):
        def __init__(self, words, vocab):
            prepared.extend(words)
            super().__init__(words, vocab)
    texts = [f"The cat number {i} sat. " * 12_000 for i in range(5)]
    assert sum(map(len, texts)) > 2 * ss.SLICE
    batch = pa.record_batch([pa.array(range(5)), pa.array(range(5)), pa.array(texts)], ["doc_id", "seed", "text"])
    alone = [[(i, p.tolist()) for p, _, _ in ss.sample_texts([t], np.array([i]), vocab, 2)[0]] for i, t in enumerate(texts)]
    monkeypatch.setattr(ss, "Lattice", Recorded)
    got = [row for part in ss._encode_batch(batch, vocab, 2) for row in part.to_pylist()]
    assert len(prepared) == len(set(prepared)) > 0
    assert [(r["doc_id"], r["pieces"]) for r in got] == sum(alone, []) and all(r["is_exact"] for r in got)


def test_wrong_pieces_do_not_spell_the_text():
    vocab, texts = ss.vocabulary(ss.default_model()), ["é ▁\n", "cat", "cat", "", None, "cat"]
    pieces = [ss.sample_texts([t], np.array([1]), vocab, 1)[0][0][0].tolist() for t in texts]
    pieces[2], pieces[5] = pieces[0], []
    assert ss.spells(pa.array(pieces, pa.list_(pa.int32())), pa.array(texts), vocab).to_pylist() == [True, True, False, True, True, False]


def test_single_random_numbers_equal_those_of_arrays():
    keys, counters = np.array([0, 5, 2 ** 64 - 1], np.uint64), np.array([0, 1 << 52, 977])
    assert ss.uniform(keys, counters).tolist() == [ss.uniform_number(int(k), int(c)) for k, c in zip(keys, counters)]
