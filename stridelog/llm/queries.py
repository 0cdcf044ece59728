"""The operators applied to the tables of a data folder, one function each."""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import load
from . import (decontamination, html_extraction, lexical_search, license_scan, line_dedup, odd_sketch, quality, reply_trees,
               secret_scan, simhash, subword_sampling, url_filter, whitening)


def _hex64(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that also stand earlier in the corpus."""
    return line_dedup.with_length(line_dedup.remove_repeated_passages(load(spark, root, "documents")))


def sampled_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Two distinct segmentations of every document into vocabulary pieces."""
    return subword_sampling.encode_samples(load(spark, root, "documents"), samples=2)


def benchmark_passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontamination.find_contamination(load(spark, root, "documents"), load(spark, root, "benchmark"), size=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def licenses_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    places = F.col("places")
    labels = F.transform(places, lambda p: p.label)
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return license_scan.scan_licenses(load(spark, root, "documents")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p.word)).cast("long").alias("first_word"),
        F.array_max(F.transform(places, lambda p: p.word)).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, "notices")).alias("labels"), "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    docs = load(spark, root, "documents")
    rating = F.col("rating")
    rated = docs.select("doc_id", quality.rate(F.col("text"), quality.train_quality_model(docs, load(spark, root, "labels"))).alias("rating"))
    return rated.select("doc_id", "rating.*", quality.fails_limits(rating).alias("base_failed"), quality.is_kept(rating).alias("kept"))


def _sha256_of_spans(spans: Column) -> Column:
    return F.sha2(_span_list(spans), 256)


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = F.col("secrets")
    number = lambda kind: F.size(F.filter(found, lambda s: s.kind == kind)).cast("long")
    return secret_scan.scan_secrets(load(spark, root, "documents")).select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        _sha256_of_spans(F.filter(found, lambda s: s.kind != "literal")).alias("base_sha256"),
        _span_list(found).alias("spans"))


# Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, deciding URL rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(load(spark, root, "pages"), rules)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = html_extraction.extract_main_text(load(spark, root, "pages"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def _read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, masked in zip(formatted, spans):
        turns = reply_trees.read_turns(text)
        loss = "".join(reply_trees.unescape(text[s["start"]:s["end"]]) for s in masked)
        all_turns = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append((len(turns), sha256(all_turns.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest()))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted as chat text, described by what is read
    back from that text: its turns, and the texts under the loss mask."""
    read_back = F.pandas_udf(_read_back, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    chats = reply_trees.format_conversations(reply_trees.thread_by_turn(conversations))
    return chats.select(F.col("tree").alias("conv_id"), read_back("formatted", "loss_spans").alias("r"), "formatted").select(
        "conv_id", "r.*", F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(load(spark, root, "documents"), words=4, max_bits=4)
    return found.withColumn("fingerprint", _hex64(F.col("fingerprint")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the 32 main directions, with unit variance."""
    rows, fit = whitening.whiten(load(spark, root, "embeddings"), components=32)
    shares = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances)) if fit else F.array()
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(shares, "at").cast("double").alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))


def documents_with_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id of the group that shares most of its word triples."""
    found = odd_sketch.near_duplicates(load(spark, root, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search_documents(load(spark, root, "documents"), load(spark, root, "benchmark"), k=10)
