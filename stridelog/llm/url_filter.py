"""URL rules by a sort-merge range join.

A rule names a host and the start of a path.  It fits a URL on that host or any
of its subdomains whose path starts with the rule's; the longest fitting rule
decides.

Hosts are written with their labels reversed, so that every rule becomes a
prefix, which is an interval of the sorted keys, and intervals are nested or
apart.  A URL is looked up once for each parent domain that rules can name.
Rules and lookups are range-partitioned and sorted together, and one sweep over
each partition keeps the stack of rules that are open at the current key.
Rules that opened in an earlier partition are found from the partition's first
key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for
    text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, _PARTS, 1), UPPER, LOWER), F.regexp_extract(text, _PARTS, 2)


def _key(labels: Column, path: Column) -> Column:
    # No host holds a slash, so the first one ends the host.
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sweep(carried: dict[int, list[tuple]]):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack = None
        for batch in batches:
            out = []
            for piece, key, is_url, host, path, rule, verdict in batch.itertuples(index=False, name=None):
                if stack is None:
                    stack = list(carried.get(piece, []))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    stack.append((key, rule, verdict))
                elif stack:
                    out.append((host, path, stack[-1][1], stack[-1][2]))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict"])
    return rows


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of every (host, path) of ``urls`` that has one."""
    spark = urls.sparkSession
    keyed = stage(rules.select(
        _key(_labels(F.col("host")), F.col("path")).alias("key"), F.size(_labels(F.col("host"))).alias("depth"),
        F.concat("host", "path").alias("rule"), "verdict").groupBy("key", "depth", "rule").agg(F.max("verdict").alias("verdict")))
    depth, length = keyed.agg(F.max("depth"), F.max(F.length("key"))).first()
    if not depth:
        return spark.createDataFrame([], "host string, path string, rule string, verdict string")
    labels = _labels(F.col("host"))
    lookups = urls.select("host", "path", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))).alias("n")).select(
        _key(F.slice(labels, 1, F.col("n")), F.col("path")).alias("key"), F.lit(True).alias("is_url"), "host", "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    opened = keyed.select("key", F.lit(False).alias("is_url"), F.lit(None).cast("string").alias("host"),
                          F.lit(None).cast("string").alias("path"), "rule", "verdict")
    order = ["key", "is_url", "host", "path"]
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written out, so that both reads below see the same partitions.
    events = stage(lookups.unionByName(opened).repartitionByRange(pieces, *order).sortWithinPartitions(*order)).select(
        F.spark_partition_id().alias("piece"), "key", "is_url", "host", "path", "rule", "verdict")
    starts = events.groupBy("piece").agg(F.min("key").alias("first")).select(
        "piece", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.length("first"), F.lit(length))),
                                       lambda n: F.substring(F.col("first"), F.lit(1), n))).alias("key"))
    # At most one entry for each partition and length of a rule.
    carried: dict[int, list[tuple]] = {}
    for r in starts.join(keyed, "key").orderBy("piece", F.length("key")).select("piece", "key", "rule", "verdict").collect():
        carried.setdefault(r.piece, []).append((r.key, r.rule, r.verdict))
    found = events.mapInPandas(_sweep(carried), "host string, path string, rule string, verdict string")
    return stage(found.groupBy("host", "path").agg(
        F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length(F.substring_index("rule", "/", 1)))).alias("best")
    ).select("host", "path", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, host, path, rule (the longest
    fitting one, or null) and verdict (the rule's, or ``otherwise``).

    ``rules`` has host, path and verdict.  Of equal rules with different
    verdicts the alphabetically last (block before allow) counts; of different
    rules of one length, the one with the longer host.  URLs that are null or lack ``://``
    have an empty host and path, and no rule."""
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    matches = _matches(urls.select("host", "path").filter("host <> ''").distinct(), rules)
    return urls.join(matches, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
