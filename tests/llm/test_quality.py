"""Quality counts against plain loops, and the classifier on labelled documents kept apart."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stridelog.llm import quality
from stridelog.sources.tables import load


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a", "a b c", "a a a a", "é x é y", "x\ny\nx\n \n \nx", "# <b> | $5"]
    texts += ["".join(rng.choice("abé#") + rng.choice(" \n\x0b") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts.append("w " * 100000)
    df = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, rating double")
    got = {r.doc_id: tuple(r.r)[:5] for r in df.select("doc_id", quality.rate(df.text, None).alias("r")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs, labels = load(spark, root, "documents"), load(spark, root, "labels")
    model = quality.train_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    rated = docs.join(labels.filter("doc_id % 2 = 1"), "doc_id").repartition(8).select("quality", quality.rate(F.col("text"), model).alias("r"))
    right = rated.filter(~quality.fails_limits(F.col("r"))).agg(F.avg(((F.col("r.p_good") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.98


def test_too_few_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert quality.train_quality_model(docs, labels) is None
    assert quality.train_quality_model(docs.limit(0), labels.limit(0)) is None
