"""Documents made into training data, stage by stage.

Each stage takes (spark, documents, data folder) and returns the documents that
go on, with their columns; the last returns sampled encodings.  Every stage's
result is written as Parquet and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from stridelog.llm import decontamination, line_dedup, quality, simhash, subword_sampling
from stridelog.session import work_path
from stridelog.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules.  Null texts have no words and do not."""
    model = quality.train_quality_model(load(spark, root, "documents"), load(spark, root, "labels"))
    rated = docs.select(F.struct(*docs.columns).alias("doc"), quality.rate(F.col("text"), model).alias("rating"))
    return rated.filter(quality.is_kept(F.col("rating"))).select("doc.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus.  None is left
    out, not even when nothing of its text remains."""
    return line_dedup.with_length(line_dedup.remove_repeated_passages(docs))


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, text, doc) of each row.  Ids may be missing or shared, so a row is known
    by its id and its text; among keys, those with an id come first."""
    key = F.struct(F.col("doc_id").isNull().alias("is_unknown"), "doc_id", F.xxhash64("text").alias("digest"))
    return docs.select(key.alias("key"), "text", F.struct(*docs.columns).alias("doc"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; of equal rows,
    one.  Texts without words are copies of each other."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col="key", words=4, max_bits=4)
    first = groups.filter("key = component_id").select("key")
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark.  Each row is judged by its own
    text, whatever its id; null texts hold none."""
    keyed = _keyed(docs)
    found = decontamination.find_contamination(keyed, load(spark, root, "benchmark"), size=10, id_col="key")
    return keyed.join(found.filter(F.size("spans") > 0).select("key"), "key", "left_anti").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Two distinct segmentations of each document into vocabulary pieces."""
    return subword_sampling.encode_samples(docs, samples=2)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("subword encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = load(spark, root, "documents"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
