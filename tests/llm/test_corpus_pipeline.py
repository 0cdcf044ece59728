"""The pipeline's stages on small made-up documents with missing and shared ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def _text(seed: int, words: int = 80) -> str:
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(words))


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_of_each_group_of_near_copies_stays(spark):
    a, b, c = _text(1), _text(2), _text(3)
    docs = _documents(spark, [(5, a), (3, a), (None, a), (None, b), (None, b), (7, c), (7, c), (7, _text(4)), (8, None), (9, "")])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert _rows(kept) == sorted([(3, a), (None, b), (7, c), (7, _text(4)), (8, None)], key=str)


def test_only_contaminated_documents_go(spark, tmp_path):
    item = _text(5, 30)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    bad, good = f"Before it. {item} After it.", _text(6)
    docs = _documents(spark, [(1, bad), (1, good), (None, bad), (None, good), (None, good), (2, None)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert _rows(kept) == sorted([(1, good), (None, good), (None, good), (2, None)], key=str)
