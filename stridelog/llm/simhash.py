"""Near-duplicate texts by SimHash.

A text's fingerprint has 64 bits: bit i is set when more than half of the
hashes of its word shingles have bit i set.  Two texts are linked when their
fingerprints differ in at most ``max_bits`` bits, and a group is everything
reachable over links.

Links are found with an inverted index over byte positions.  Fingerprints at
most four bits apart agree in at least four of their eight bytes, so they also
agree in one of a fixed family of byte triples (``covering_triples``).  The
index lists the distinct fingerprints under each triple; within a list, the
shared positional bytes of each pair are tallied, pairs short of four are
dropped, and the rest are verified bit by bit.  A list returns links that span
its groups instead of all its pairs, and a long list is cut into blocks which
are compared two at a time, so that no task holds more than two blocks.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage
from .components import smallest_reachable

SEED = 42
BYTES = 8
# Rows of one index list that are compared in one block.
BLOCK = 2048
# Bytes of hashes whose bits are counted at a time, to bound memory on long texts.
CHUNK = BYTES * 65536


def text_fingerprint(text: str | None, words: int) -> int:
    """Fingerprint of one text as a signed 64-bit number (0 without words)."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    number = len(digests) // BYTES
    counts = np.zeros(64, np.int64)
    for i in range(0, len(digests), CHUNK):
        bits = np.unpackbits(np.frombuffer(digests[i:i + CHUNK], np.uint8))
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > number).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of ``text`` over shingles of ``words`` words.  A-Z are read as
    a-z, and words are split at ASCII white space.  A text of fewer words is one
    shingle; null and empty texts have fingerprint 0."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, words)).astype("int64")
    return of(text)


def covering_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that every four of the eight positions
    contain one.  With the positions dealt to three parts in turn, these are
    the triples inside one part and those with two positions in a part and one
    in the next."""
    def covers(triple: tuple[int, ...]) -> bool:
        parts = [p % 3 for p in triple]
        return any(parts.count(p) == 3 or parts.count(p) == 2 and parts.count((p + 1) % 3) == 1 for p in range(3))
    return [t for t in combinations(range(BYTES), 3) if covers(t)]


def _index_keys(fp: Column) -> Column:
    """The index lists that a fingerprint belongs to: a triple's number with its three bytes."""
    def byte(p: int, slot: int) -> Column:
        return F.shiftleft(F.shiftrightunsigned(fp, 8 * p).bitwiseAND(F.lit(255)), 8 * slot)
    return F.array(*[
        F.lit(n << 24).cast("long").bitwiseOR(byte(t[0], 2)).bitwiseOR(byte(t[1], 1)).bitwiseOR(byte(t[2], 0))
        for n, t in enumerate(covering_triples())])


def spanning_links(fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same groups as all pairs of ``fps`` at most
    ``max_bits`` bits apart: each group's members with its first."""
    least = BYTES - max_bits
    rest = np.unique(fps.astype(np.int64))
    roots, members = [], []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ = [root]
        while open_ and len(rest):
            differ = rest ^ open_.pop()
            shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = (shared >= least) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
            if near.any():
                found = rest[near]
                roots.append(np.full(len(found), root))
                members.append(found)
                open_.extend(found)
                rest = rest[~near]
    if not roots:
        return np.array([], np.int64), np.array([], np.int64)
    return np.concatenate(roots), np.concatenate(members)


def near_links(fps: DataFrame, max_bits: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``fps`` (distinct values in
    a column ``fp``) reachable in steps of at most ``max_bits`` bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index is complete for at most 4 differing bits")
    index = fps.select("fp", F.explode(_index_keys(F.col("fp"))).alias("key"))
    sizes = stage(index.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    lists = (index.join(sizes, "key").withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("fp").alias("fps")))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(lists_: pd.Series) -> pd.Series:
        out = []
        for one in lists_:
            a, b = spanning_links(np.asarray(one), max_bits)
            out.append([{"a": int(x), "b": int(y)} for x, y in zip(a, b)])
        return pd.Series(out)
    return lists.select(F.explode(links("fps")).alias("l")).select("l.a", "l.b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id among all texts reachable over links of
    at most ``max_bits`` differing bits.

    Null and empty texts share fingerprint 0 and are linked like any others.
    Rows that repeat an id are returned as often as given.  A group in which
    every id is null has a null component_id.  An empty table gives no rows."""
    marked = stage(docs.select(F.col(id_col), fingerprint(F.col(text_col), words).alias("fp")))
    distinct = stage(marked.groupBy("fp").agg(F.min(id_col).alias("least")))
    groups = smallest_reachable(distinct.select(F.col("fp").alias("node"), "least"), near_links(distinct.select("fp"), max_bits))
    return marked.join(groups.withColumnRenamed("node", "fp"), "fp").select(
        id_col, F.col("fp").alias("fingerprint"), F.col("least").alias("component_id"))
