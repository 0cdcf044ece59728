"""Removal of passages that stand in several places of the corpus.

A passage is a run of whole lines with at least ``words`` words or
``characters`` characters.  Each line starts one shortest passage and ends
another.  Wherever a longer passage stands, these shortest ones stand in it too
and cover all of its lines, so looking for them alone finds every repeated
passage from its first line to its last, whatever stands around it.

Passages are compared by 128 bits of SHA-256 over their lines.  Of equal ones
the first place (by id, then line) stays, and the lines of the others are
removed.  Blank lines do not count: they belong to the line before them and go
with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..session import stage
from .expressions import broadcast_if_small, let


def _lines(text: Column) -> Column:
    """Lines of a text, each with the blank lines after it."""
    return F.split(text, r"\n(?=[^\S\n]*+\S)")


def _own(line: Column) -> Column:
    """A line without the blank lines after it."""
    return F.substring_index(line, "\n", 1)


def _digests(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.sha2(_own(line), 256))


def _digest_of_run(digests: Column, first: Column, last: Column) -> Column:
    """Digest of the lines from ``first`` to ``last``, counted from 1."""
    joined = F.sha2(F.array_join(F.slice(digests, first, last - first + 1), "\n"), 256)
    return F.unhex(F.substring(F.when(first == last, F.get(digests, first - 1)).otherwise(joined), 1, 32))


def _shortest_passages(lines: Column, words: int, characters: int) -> Column:
    """For each line the shortest passages that start and end there, as (first, last), each once."""
    def size_of(line: Column) -> Column:
        # Words need no count where the characters suffice.
        count = F.when(F.length(line) >= characters, 0).otherwise(F.size(F.filter(F.split(line, r"\s+"), lambda w: w != "")))
        return F.struct(count.alias("words"), F.length(line).alias("characters"))

    def is_enough(total: Column) -> Column:
        return (total["words"] >= words) | (total["characters"] >= characters)

    def needed(sizes: Column) -> Column:
        """How many of the first lines make a passage; null if all do not."""
        def add(total: Column, size: Column) -> Column:
            return F.when(is_enough(total), total).otherwise(F.struct(
                (total["words"] + size["words"]).alias("words"), (total["characters"] + size["characters"]).alias("characters"),
                (total["n"] + 1).alias("n")))
        nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("characters"), F.lit(0).alias("n"))
        return F.aggregate(sizes, nothing, add, lambda total: F.when(is_enough(total), total["n"]))

    def passages(sizes: Column) -> Column:
        # Only the first line of a text can be without a word, so no shortest passage has more than
        # words + 1 lines; most have few.
        def last(first: Column) -> Column:
            return first - 1 + F.coalesce(*[needed(F.slice(sizes, first, n)) for n in (4, words + 1)])

        def first(last: Column) -> Column:
            def lines_before(n: int) -> Column:
                start = F.greatest(last - n + 1, F.lit(1))
                return F.reverse(F.slice(sizes, start, last - start + 1))
            return last + 1 - F.coalesce(*[needed(lines_before(n)) for n in (4, words + 1)])

        def both(lasts: Column) -> Column:
            starting = F.transform(lasts, lambda end, i: F.struct((i + 1).alias("first"), end.alias("last")))
            ending = F.transform(lasts, lambda _, i: F.struct(first(i + 1).alias("first"), (i + 1).alias("last")))
            new = F.filter(ending, lambda p: F.get(lasts, p["first"] - 1) != p["last"])
            return F.concat(F.filter(starting, lambda p: p["last"].isNotNull()), new)
        return let(F.transform(F.sequence(F.lit(1), F.size(sizes)), last), both)
    return let(F.transform(lines, lambda line: size_of(_own(line))), passages)


def _passages(text: Column, words: int, characters: int) -> Column:
    """The shortest passages of a text as (first, last, hash), lines counted from 1."""
    return let(_lines(text), lambda lines: let(_digests(lines), lambda digests: F.transform(
        _shortest_passages(lines, words, characters),
        lambda p: F.struct(p["first"], p["last"], _digest_of_run(digests, p["first"], p["last"]).alias("hash")))))


def _without(text: Column, repeats: Column) -> Column:
    """``text`` without those of ``repeats`` (first, last, hash) that it really holds."""
    def of_lines(lines: Column) -> Column:
        equal = let(_digests(lines), lambda digests: F.filter(
            repeats, lambda r: _digest_of_run(digests, r["first"], r["last"]) == r["hash"]))
        gone = F.flatten(F.transform(equal, lambda r: F.sequence(r["first"], r["last"])))
        kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i - 1)), "\n")
    return let(_lines(text), of_lines)


def _row_of(id_col: str, text_col: str) -> Column:
    """What a row is known by: ids may be missing or shared by different texts."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))


def repeated_passages(docs: DataFrame, words: int = 50, characters: int = 200,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(of, repeats): for each document with passages that also stand earlier in
    the corpus, its id and digest, and the lines and digests of those passages."""
    found = docs.select(_row_of(id_col, text_col).alias("of"), F.explode(_passages(F.col(text_col), words, characters)).alias("p"))
    passages = stage(found.select("of", "p.*"))
    firsts = stage(passages.groupBy("hash").agg(
        F.min(F.struct("of", "first", "last")).alias("at"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash", "at"))
    # A passage that stands in many documents is one key of this join, which adaptive execution can split.
    # Places that overlap the first one in its own document are part of it.
    later = passages.join(broadcast_if_small(firsts, 100), "hash").filter(
        ~((F.col("of") == F.col("at.of")) & (F.col("first") <= F.col("at.last"))))
    return later.groupBy("of").agg(F.collect_list(F.struct("first", "last", "hash")).alias("repeats"))


def remove_repeated_passages(docs: DataFrame, words: int = 50, characters: int = 200,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, and ``text_col`` without its
    repeated passages; a text of which nothing is left is empty, and null stays null.

    Rows without an id come first.  Rows that share an id are told apart by their
    texts; those with the same text too count as one document, so what one of them
    keeps, its equals keep as well."""
    repeats = repeated_passages(docs, words, characters, id_col, text_col)
    rows = docs.select(_row_of(id_col, text_col).alias("of"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    text = F.col("doc")[text_col]
    left = F.when(F.col("repeats").isNull(), text).otherwise(_without(text, F.col("repeats")))
    return rows.join(repeats, "of", "left").select("doc", left.alias("left")).select(
        *[F.col("left").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])


def with_length(docs: DataFrame, length_col: str = "n_chars", text_col: str = "text") -> DataFrame:
    """``docs`` with ``length_col`` set to the length of the text as it is now."""
    return docs.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
