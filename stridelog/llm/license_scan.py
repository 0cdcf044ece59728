"""License notices in documents: fixed phrases, and notices close to known ones.

A notice is found where one line, or as many words in a row as the notice has,
hold ``threshold`` of its distinct words.  The latter finds notices that are
wrapped over several lines.

Documents that can hold a notice are found by a set-similarity join of its words
with theirs.  Words are ordered by how many documents hold them.  A document
that holds ``needed`` of a notice's n words lacks at most n - needed of them, so
it holds one of the rarest n - needed + 1: only these are joined.  Documents with
too few words left from the joined one on are dropped, and the shared words of
the rest are counted.  Lines and rows of words are read in what is left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from .expressions import let

# Label of each phrase, and its words.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Well-known notices by label.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "You can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and non-ASCII characters, as they are written."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BREAKS), lambda w: w != "")


def _phrase_places(text: Column, words: Column, phrases: dict[str, str]) -> Column:
    """(label, word) for each place where a phrase's words follow each other."""
    def places_of(label: str, parts: list[str], lowered: Column) -> Column:
        def follows(i: Column) -> Column:
            test = F.get(lowered, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                test = test & (F.get(lowered, i + k) == part)
            return test
        starts = F.filter(F.sequence(F.lit(0), F.size(lowered)), follows)
        return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("word")))

    def places(lowered: Column) -> Column:
        return F.concat(*[places_of(label, phrase.split(), lowered) for label, phrase in phrases.items()])
    # Most texts hold no phrase, and this test is much cheaper than the search.
    holds = "(?i)" + "|".join("[^0-9a-z]+".join(p.split()) for p in phrases.values())
    none = F.array().cast("array<struct<label: string, word: int>>")
    return F.when(text.rlike(holds), let(F.transform(words, lambda w: F.lower(w)), places)).otherwise(none)


def _most_held(text: Column, tokens: Column, length: Column) -> Column:
    """The most of the distinct ``tokens`` that one line or ``length`` words in a row hold."""
    def held(words: Column) -> Column:
        return F.size(F.array_intersect(words, tokens))

    def in_a_row(words: Column) -> Column:
        # The best row of words can start at one of the tokens.
        starts = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_contains(tokens, F.get(words, i - 1)))
        return F.array_max(F.transform(starts, lambda i: held(F.slice(words, i, length))))
    in_lines = F.array_max(F.transform(F.split(text, "\n"), lambda line: held(words_of(line))))
    return F.greatest(in_lines, let(words_of(text), in_a_row))


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.85,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, notices, score) of different texts: labels of the notices of which one line of the
    document, or as many words in a row as the notice has, hold at least
    ``threshold`` of the words, and the highest share held."""
    spark = docs.sparkSession
    words = words_of(F.lower("notice"))
    known = spark.createDataFrame(notices, "label string, notice string").select(
        "label", F.array_distinct(words).alias("tokens"), F.size(words).alias("length")).collect()
    vocabulary = sorted({t for k in known for t in k.tokens})
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")).alias("of"), F.lower(text_col).alias("body"))
    held = texts.select("of", "body", F.array_intersect(words_of(F.col("body")), F.lit(vocabulary)).alias("held"))
    # One row for each word of the notices.
    counts = {r.token: r["count"] for r in held.select(F.explode("held").alias("token")).groupBy("token").count().collect()}
    rank = {t: i for i, t in enumerate(sorted(vocabulary, key=lambda t: (counts.get(t, 0), t)))}
    entries = []
    for number, k in enumerate(known):
        ordered = sorted(k.tokens, key=rank.get)
        needed = math.ceil(threshold * len(ordered))
        entries += [(t, place, number, k.label, ordered, needed, k.length) for place, t in enumerate(ordered[:len(ordered) - needed + 1])]
    index = spark.createDataFrame(entries, "token string, place int, number int, label string, tokens array<string>, needed int, length int")
    fewest = min(e[5] for e in entries)
    prefixes = F.lit(sorted({e[0] for e in entries}))
    candidates = held.filter((F.size("held") >= fewest) & F.arrays_overlap("held", prefixes)).select(
        "of", "body", "held", F.explode(F.array_intersect("held", prefixes)).alias("token"))
    shared = F.array_intersect("tokens", "held")
    # A document meets a notice at each joined word it holds; the rarest one counts.
    close = (candidates.join(F.broadcast(index), "token")
             .filter((F.size("held") >= F.col("needed")) & (F.size("tokens") - F.col("place") >= F.col("needed")))
             .filter((F.size(shared) >= F.col("needed")) & (F.get(shared, F.lit(0)) == F.col("token")))
             .select("of", "label", "needed", F.size("tokens").alias("n"), _most_held(F.col("body"), F.col("tokens"), F.col("length")).alias("most"))
             .filter("most >= needed"))
    return close.groupBy("of").agg(F.collect_set("label").alias("notices"), F.max(F.col("most") / F.col("n")).alias("score")).select("of.*", "notices", "score")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  threshold: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, n_words, places (label and word
    number, from 0, of each phrase), notices (labels of known notices) and score
    (the highest share of a notice's words in one place; 0 without a notice).

    Null texts have no words.  Notices are gathered by id and text, so rows that share an id keep their own."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.xxhash64(text_col).alias("_text"), let(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), _phrase_places(text, words, phrases).alias("places"))).alias("w"))
    found = find_notices(docs, notices, threshold, id_col, text_col).withColumnRenamed("id", "_of")
    return counted.join(found, counted[id_col].eqNullSafe(found["_of"]) & (F.col("_text") == F.col("digest")), "left").select(
        id_col, "w.n_words", "w.places", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
