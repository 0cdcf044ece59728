"""Benchmark passages in documents, by a prefix-filtered join.

A window is ``size`` consecutive words of a benchmark item, or a whole shorter
item.  A document can only hold a window if it holds each of its shingles (runs
of a few words), so it is enough to join on the shingle that is rarest in the
corpus.  Each place of that shingle gives one possible start of the window;
there, the words are compared in full.

Documents and benchmark stay distributed.  Hashes of shingles only find
candidates: whether a window occurs is decided by its words.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage
from .expressions import broadcast_if_small, let

# Runs of characters that are no ASCII letters or digits and not beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _fold(text: Column) -> Column:
    """Lower case in all alphabets, which is faster than in ASCII alone.  Texts equal
    but for the case of ASCII letters stay equal: only the form of a small sigma
    depends on what stands around it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _runs(words: Column, length: Column | int, make: Callable[[Column, Column], Column]) -> Column:
    """``make`` of (start, words) for each run of ``length`` words, starts counted from 0."""
    length = F.lit(length) if isinstance(length, int) else length
    starts = F.when((length > 0) & (F.size(words) >= length), F.sequence(F.lit(0), F.size(words) - length))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: make(i, F.slice(words, i + 1, length)))


def _windows(items: DataFrame, size: int) -> DataFrame:
    """(item, window) for each window, its words joined by spaces."""
    found = let(_words(_lower_ascii(F.col("text"))), lambda words: _runs(
        words, F.least(F.size(words), F.lit(size)), lambda _, run: F.array_join(run, " ")))
    return items.select("item", F.explode(found).alias("window")).distinct()


def _window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """(window, length, offset, hash) for each shingle of each distinct window."""
    words = F.split(_fold(F.col("window")), " ")
    hashes = let(words, lambda w: _runs(w, F.least(F.size(w), F.lit(shingle)), lambda _, run: F.xxhash64(run)))
    return windows.select("window").distinct().select(
        "window", F.size(words).alias("length"), F.posexplode(hashes).alias("offset", "hash"))


def _shingle_places(texts: DataFrame, shingles: DataFrame, lengths: list[int]) -> DataFrame:
    """(of, at, hash) wherever one of ``shingles`` stands in a text."""
    places = let(_words(_fold(F.col("text"))), lambda words: F.concat(*[
        _runs(words, n, lambda i, run: F.struct(i.alias("at"), F.xxhash64(run).alias("hash"))) for n in lengths]))
    return texts.select("of", F.explode(places).alias("p")).select("of", "p.*").join(broadcast_if_small(shingles, 16), "hash")


def _window_starts(places: DataFrame, shingles: DataFrame) -> DataFrame:
    """(of, start, length) wherever the rarest shingle of a window stands.  Windows
    with a shingle that stands nowhere are left out."""
    counts = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    rarest = shingles.join(counts, "hash", "left").groupBy("window", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "hash")).alias("s")).filter("s.n > 0")
    prefixes = stage(rarest.select("s.hash", "s.offset", "length").distinct())
    return places.join(broadcast_if_small(prefixes, 24), "hash").select(
        "of", (F.col("at") - F.col("offset")).alias("start"), "length").filter("start >= 0").distinct()


def _occurrences(texts: DataFrame, starts: DataFrame, windows: DataFrame) -> DataFrame:
    """(of, span, window) for those of ``starts`` where a window really stands."""
    wanted = starts.groupBy("of").agg(F.collect_list(F.struct("start", "length")).alias("starts"))
    there = let(_words(F.col("text")), lambda words: F.transform(F.filter("starts", lambda s: s["start"] + s["length"] <= F.size(words)), lambda s: F.struct(
        F.struct(s["start"].alias("start"), (s["start"] + s["length"]).alias("end")).alias("span"),
        _lower_ascii(F.array_join(F.slice(words, s["start"] + 1, s["length"]), " ")).alias("window"))))
    read = texts.join(broadcast_if_small(wanted, 24, starts), "of").select("of", F.explode(there).alias("t")).select("of", "t.*")
    return read.join(windows.select("window").distinct(), "window", "left_semi").distinct()


def _merged(lists: pd.Series) -> pd.Series:
    """Spans in order, those that overlap or touch joined."""
    def merge(spans: list[dict]) -> list[dict]:
        out: list[dict] = []
        for start, end in sorted((s["start"], s["end"]) for s in spans):
            if out and start <= out[-1]["end"]:
                out[-1]["end"] = max(end, out[-1]["end"])
            else:
                out.append({"start": start, "end": end})
        return out
    return lists.map(merge)


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, shingle: int = 5, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_words, spans (places of
    benchmark windows as word numbers, ends exclusive, overlaps joined), and
    items (ids, as sorted strings, of the items with a window there).

    Null texts have no words, and items without words match nothing.  Items
    without an id mark spans but are not listed.  Rows that share an id are told
    apart by their texts."""
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")).alias("of"), F.col(text_col).alias("text"))
    windows = stage(_windows(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")), size))
    shingles = stage(_window_shingles(windows, shingle))
    lengths = [r[0] for r in shingles.select(F.least("length", F.lit(shingle))).distinct().collect()]  # at most ``shingle`` numbers
    places = stage(_shingle_places(texts, stage(shingles.select("hash").distinct()), lengths or [shingle]))
    found = stage(_occurrences(texts, stage(_window_starts(places, shingles)), windows))
    items = found.select("of", "window").distinct().join(windows.filter("item IS NOT NULL"), "window").select("of", "item").distinct()
    parts = stage(found.select("of", "span", F.lit(None).cast("string").alias("item")).unionByName(items, allowMissingColumns=True))
    merge = F.pandas_udf(_merged, "array<struct<start: int, end: int>>")
    whole = parts.groupBy("of").agg(F.collect_set("span").alias("spans"), F.sort_array(F.collect_set("item")).alias("items")).select(
        "of", merge("spans").alias("spans"), "items")
    counted = texts.select("of", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(broadcast_if_small(whole, 64, parts), "of", "left").select(
        F.col("of.id").alias(id_col), "n_words", F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
