"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import work_path


def _written(df: DataFrame) -> DataFrame:
    """``df`` written below the checkpoint folder and read back.  The files tell
    Spark how large each round's table is.  The size estimates of checkpointed frames
    are multiplied by every join instead, until the numbers themselves fill the memory."""
    path = work_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _distinct(df: DataFrame) -> DataFrame:
    return df.filter("a <> b").distinct()


def _to_smallest_larger(links: DataFrame) -> DataFrame:
    """Every node sends its larger neighbours to the smallest node it sees."""
    both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
    least = _written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
    return _distinct(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _to_smallest_smaller(links: DataFrame) -> DataFrame:
    """Every node sends itself and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = _written(down.groupBy("a").agg(F.min("b").alias("m")))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _distinct(moved.unionByName(least.select("a", F.col("m").alias("b"))))


def _stars(links: DataFrame) -> DataFrame:
    """(a, b) with b the smallest node of a's component, for every linked a but b.

    Alternates the two star operations until nothing changes, which takes about
    as many rounds as the longest chain of links has binary digits.  Every
    round's links are written to the checkpoint folder."""
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    now = _written(_distinct(links))
    seen = mark(now)
    while seen[0]:
        now = _written(_to_smallest_smaller(_to_smallest_larger(now)))
        before, seen = seen, mark(now)
        if seen == before:
            break
    return now


def smallest_reachable(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (node, least) with ``least`` lowered to the smallest value of
    any node reachable over ``links`` (a, b); rows without links stay as they
    are.  The result is written to the checkpoint folder."""
    stars = _stars(links)
    rooted = _written(nodes.join(stars, nodes.node == stars.a, "left").select(
        "node", F.coalesce("b", "node").alias("root"), "least"))
    lowest = _written(rooted.groupBy("root").agg(F.min("least").alias("least")))
    return _written(rooted.drop("least").join(lowest, "root").select("node", "least"))
