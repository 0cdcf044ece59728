"""Exact positions and running sums inside groups that may be huge.

A window partitioned by a group key sorts each group inside one task, so a
hot key (one athlete holding a third of all rows) becomes a straggler.  The
helpers here range-partition on (group, order) instead: a hot group is split
over many partitions, each piece is numbered locally, and a small table of
per-piece counts supplies the offset of every piece.  Rows with equal sort
keys land in the same partition, so competition ranks stay exact too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import stage


def _order_cols(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def positions_within(df: DataFrame, group: list[str], order: list[Column | str], out: str = "position",
                     method: str = "row_number", sums: dict[str, str] | None = None,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based row_number (or competition ``rank``) of each row
    within ``group`` by ``order``.  ``sums`` maps an output name to a numeric
    column whose running total (inclusive, in that order) is added as well."""
    if method not in ("row_number", "rank"):
        raise ValueError("method must be row_number or rank")
    sums = sums or {}
    order_cols = _order_cols(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The pieces are sampled, so they are written out: counted twice from the
    # source, they could come out differently and the offsets would not fit.
    ranged = stage(df.repartitionByRange(n, *[F.col(g) for g in group], *order_cols)).withColumn("_piece", F.spark_partition_id())
    local_w = Window.partitionBy("_piece", *group).orderBy(*order_cols)
    run_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_fn = F.row_number() if method == "row_number" else F.rank()
    ranked = ranged.withColumn("_local", local_fn.over(local_w))
    for name, col in sums.items():
        ranked = ranked.withColumn(f"_run_{name}", F.sum(col).over(run_w))
    pieces = ranged.groupBy("_piece", *group).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(col).alias(f"_tot_{name}") for name, col in sums.items()])
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_piece", *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums])
    joined = ranked.join(offsets, ["_piece", *group], "left")
    result = joined.withColumn(out, (F.col("_local") + F.col("_off")).cast("int"))
    for name in sums:
        result = result.withColumn(name, F.col(f"_run_{name}") + F.col(f"_off_{name}"))
    drop = ["_piece", "_local", "_off"] + [f"_run_{n_}" for n_ in sums] + [f"_off_{n_}" for n_ in sums]
    return result.drop(*drop)


def top_k_within(df: DataFrame, group: list[str], order: list[Column | str], k: int,
                 out: str = "rank") -> DataFrame:
    """First ``k`` rows per group with their 1-based position.  The filter on
    row_number lets Spark insert a partial per-group limit before the
    shuffle, so no task ever holds more than ``k`` rows of a group per
    input partition."""
    w = Window.partitionBy(*group).orderBy(*_order_cols(order))
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k)


def greatest_before(df: DataFrame, group: list[str], at: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among the rows of ``group`` with an
    earlier ``at``, null when there is none.  Each row needs its own ``at``.

    Rows are compared within their day, and days through their greatest
    values, so that a group with a long history is spread over many tasks."""
    days = df.withColumn("_day", F.to_date(at))
    in_order = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = (days.groupBy(*group, "_day").agg(F.max(value).alias("_top"))
                    .select(*group, "_day", F.max("_top").over(in_order).alias("_before")))
    same_day = Window.partitionBy(*group, "_day").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("_earlier", F.max(value).over(same_day)).join(earlier_days, [*group, "_day"])
            .withColumn(out, F.greatest("_earlier", "_before")).drop("_day", "_earlier", "_before"))
