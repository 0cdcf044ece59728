"""Near-duplicate texts by MinHash with odd sketches.

A text is the set of its word shingles, and two texts are linked when the shared
shingles are a large enough part of all they have.

1.  A set's MinHash samples are cut into bands.  Sets with an equal band meet in
    its list; linked sets share a band all but surely (see ``rows_per_band``).
2.  The samples are also folded into a bitmap that keeps only whether a bit was hit
    an odd number of times.  Each sample that two sets do not share changes at most
    two bits, so sets whose bitmaps differ in more bits than linked sets can are no
    candidates.  What candidates can reach together is a candidate group.
3.  The full sets of a group are compared where the group lies.  A group beyond
    the size of a block is dealt into blocks, twice and differently, which joins
    what belongs together.  Then only the sets outside the group's main part have
    to meet all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage
from .components import smallest_reachable

SAMPLES = 120
SKETCH_BITS = 256
# Largest chance for linked sets to share no band.
MISS_CHANCE = 1e-6
# Sketches of one list that are compared at a time, and shingles of one group.
LIST_BLOCK = 4096
GROUP_BLOCK = 1_000_000
# Shingles whose samples are drawn at a time, to bound memory on long texts.
CHUNK = 4096

_random = np.random.default_rng(7)
_FLIPS = _random.integers(0, 2 ** 64, SAMPLES, np.uint64)
_FACTORS = _random.integers(0, 2 ** 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def rows_per_band(percent: int) -> int:
    """The most samples a band may have for linked sets to share one all but surely."""
    share = percent / 100
    fits = [r for r in range(1, SAMPLES + 1) if SAMPLES % r == 0 and (1 - share ** r) ** (SAMPLES // r) <= MISS_CHANCE]
    return max(fits, default=1)


def most_bits(percent: int) -> int:
    """Bits in which the sketches of linked sets can differ: two for each sample
    they do not share, with room for chance."""
    share = percent / 100
    return math.ceil(2 * (SAMPLES * (1 - share) + 5.5 * math.sqrt(SAMPLES * share * (1 - share)) + 1))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles.  A-Z are read as a-z; a text of fewer
    words is one shingle, and one without words has none."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.array([], np.uint64)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    return np.unique(np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, shingles)), ">u8").astype(np.uint64))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the sample orders."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), CHUNK):
        mixed = (hashes[i:i + CHUNK] ^ _FLIPS[:, None]) * _FACTORS[:, None]
        least = np.minimum(least, mixed.min(axis=1))
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """Bits that an odd number of (place, sample) pairs fall on."""
    mixed = (samples + np.arange(SAMPLES, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    hits = np.bincount((mixed >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((hits & 1).astype(np.uint8)).tobytes()


def _bands(samples: np.ndarray, rows: int) -> np.ndarray:
    bands = (samples.reshape(-1, rows) * _FACTORS[:rows]).sum(axis=1, dtype=np.uint64)
    return (bands ^ _FLIPS[:len(bands)]).astype(np.int64)


def _described(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """(id, mark, n, node, bands, sketch) of each text; node is a digest of its whole
    set, and null without words."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, texts = batch.columns
            sizes, nodes, bands, sketches = [], [], [], []
            for text in texts:
                hashes = shingle_set(text.as_py(), words)
                sizes.append(len(hashes))
                if not len(hashes):
                    nodes.append(None), bands.append(None), sketches.append(None)
                    continue
                samples = minhash(hashes)
                nodes.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                bands.append(_bands(samples, rows))
                sketches.append(odd_sketch(samples))
            yield pa.RecordBatch.from_arrays(
                [ids, marks, pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())], ["id", "mark", "n", "node", "bands", "sketch"])
    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("text").alias("mark"), "text").mapInArrow(
        describe, f"id {kind}, mark long, n long, node binary, bands array<long>, sketch binary")


def _spanning(count: int, near) -> list[tuple[int, int]]:
    """Links among ``count`` items that connect the same groups as all pairs for
    which ``near(item, others)`` holds: each group's members with its first."""
    links, rest = [], np.arange(count)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        open_ = [root]
        while open_ and len(rest):
            found = near(open_.pop(), rest)
            if found.any():
                links += zip(repeat(int(root)), rest[found].tolist())
                open_.extend(rest[found])
                rest = rest[~found]
    return links


def sketch_links(sketches: list[bytes], bits: int) -> list[tuple[int, int]]:
    """Links among sketches that differ in at most ``bits`` bits."""
    held = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    return _spanning(len(held), lambda one, others: np.bitwise_count(held[others] ^ held[one]).sum(axis=1, dtype=np.int64) <= bits)


def set_links(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links among sets that share enough; set i is ``hashes[bounds[i]:bounds[i + 1]]``."""
    sizes = np.diff(bounds)
    shingles, places = np.unique(hashes, return_inverse=True)
    marked = np.zeros(len(shingles), bool)
    held = {"others": None}

    def near(one: int, others: np.ndarray) -> np.ndarray:
        if held["others"] is not others:  # the sets still unlinked, side by side
            starts = np.cumsum(sizes[others]) - sizes[others]
            at = np.arange(sizes[others].sum()) + np.repeat(bounds[others] - starts, sizes[others])
            held.update(others=others, starts=starts, places=places[at])
        own = places[bounds[one]:bounds[one + 1]]
        marked[own] = True
        shared = np.add.reduceat(marked[held["places"]], held["starts"], dtype=np.int64)
        marked[own] = False
        return 100 * shared >= percent * (sizes[others] + sizes[one] - shared)
    return _spanning(len(sizes), near)


def _links_in_lists(lists: DataFrame, find) -> DataFrame:
    """(a, b) for the links that ``find`` sees in each row's ``members``, whose first field is ``node``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                nodes = row.values.field("node")
                if found := find(row.values.field("held")):
                    a, b = map(pa.array, zip(*found))
                    yield pa.RecordBatch.from_arrays([nodes.take(a), nodes.take(b)], ["a", "b"])
    return lists.select("members").mapInArrow(link, "a binary, b binary").distinct()


def _block_of(seed: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col("blocks")).cast("int")


def candidate_links(sets: DataFrame, bits: int, block: int = LIST_BLOCK) -> DataFrame:
    """Links that connect all of ``sets`` (node, bands, sketch) with an equal band and similar sketches."""
    index = sets.select("node", "sketch", F.explode("bands").alias("band"))
    lists = stage(index.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    dealt = (index.join(lists, "band").withColumn("blocks", F.ceil(F.col("n") / block).cast("int")).withColumn("own", _block_of(0))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return _links_in_lists(dealt.groupBy("band", F.least("own", "other"), F.greatest("own", "other")).agg(
        F.collect_list(F.struct("node", F.col("sketch").alias("held"))).alias("members")), lambda held: sketch_links(held.to_pylist(), bits))


def confirmed_links(members: DataFrame, percent: int, block: int = GROUP_BLOCK) -> DataFrame:
    """Links that connect all sets of a group that share enough.  ``members`` has
    (group, node, n, hashes), and should be staged."""
    def find(held: pa.Array) -> list[tuple[int, int]]:
        bounds = held.offsets.to_numpy().astype(np.int64)
        return set_links(held.flatten().to_numpy(), bounds - bounds[0], percent)

    def within(dealt: DataFrame, *keys: str) -> DataFrame:
        return _links_in_lists(dealt.groupBy("group", *keys).agg(
            F.collect_list(F.struct("node", F.col("hashes").alias("held"))).alias("members")), find)
    sizes = stage(members.groupBy("group").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks")))
    dealt = members.join(sizes, "group")
    links = within(dealt.withColumn("own", _block_of(1)), "own")
    large = dealt.filter("blocks > 1")
    if sizes.filter("blocks > 1").isEmpty():
        return links
    links = stage(links.unionByName(within(large.withColumn("own", _block_of(2)), "own")))
    parts = smallest_reachable(large.select("node", F.col("node").alias("least")), links).withColumnRenamed("least", "part")
    of_part = large.select("group", "node", "n").join(parts, "node").groupBy("group", "part").agg(F.sum("n").alias("n"))
    main = of_part.groupBy("group").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    # Every pair still to compare has a set outside the main part: these are one side, all sets the other.
    outside = stage(large.join(parts, "node").join(main.filter("most < all"), "group").withColumn("is_out", F.col("part") != F.col("main"))
                    .withColumn("out_blocks", F.ceil((F.col("all") - F.col("most")) / block).cast("int"))
                    .select("group", "node", "hashes", "is_out", "blocks", "out_blocks"))
    row = F.pmod(F.xxhash64("node", F.lit(3)), F.col("out_blocks")).cast("int")
    as_other = outside.withColumn("own", _block_of(3)).withColumn("out", F.explode(F.sequence(F.lit(0), F.col("out_blocks") - 1)))
    as_out = outside.filter("is_out").withColumn("out", row).withColumn("own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return links.unionByName(within(as_other.unionByName(as_out), "own", "out"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                    list_block: int = LIST_BLOCK, group_block: int = GROUP_BLOCK) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_shingles and ``component_id``, the
    smallest id among all texts reachable over links.  Texts are linked when at
    least ``percent`` percent of their distinct shingles of ``words`` words are shared.

    Null texts and texts without words have no shingles, are linked with nothing
    and keep their own id.  Rows that repeat an id are returned as often as given,
    each by its own text.  A group in which every id is null has a null
    component_id.  An empty table gives no rows."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = stage(_described(texts, words, rows_per_band(percent)))
    sets = stage(described.filter("n > 0").groupBy("node").agg(
        F.min("id").alias("least"), F.min(F.struct("id", "mark")).alias("at"), F.first("n").alias("n"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    links = stage(candidate_links(sets, most_bits(percent), list_block))
    groups = smallest_reachable(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select(
        "node", F.col("node").alias("least")), links).withColumnRenamed("least", "group")
    # One text of each set in a group is read again for the full set.
    wanted = sets.join(groups, "node").select("group", "node", "n", "at.*").withColumnRenamed("id", "of")
    found = texts.withColumn("mark", F.xxhash64("text")).join(wanted, "mark").filter(F.col("id").eqNullSafe(F.col("of")))
    once = found.groupBy("group", "node", "n").agg(F.first("text").alias("text"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_set(t.as_py(), words).view(np.int64) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hashes, pa.list_(pa.int64()))], ["group", "node", "n", "hashes"])
    members = stage(once.select("group", "node", "n", "text").mapInArrow(full_sets, "group binary, node binary, n long, hashes array<long>"))
    components = smallest_reachable(sets.select("node", "least"), confirmed_links(members, percent, group_block))
    return described.select("id", "n", "node").join(components, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))
