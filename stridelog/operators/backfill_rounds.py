"""Repeated calorie backfill: how many runs until every fillable activity
has its calories, and in which run each one is filled.

Each run requests, per athlete, the first ``budget`` open activities in
feed order; an activity whose latest successful detail has calories > 0 is
filled and closes, the others stay open (and at the head of the queue).
With ``c`` activities filled so far, the window of the next run therefore
ends at feed position ``c + budget``, so the filled count follows

    c(k+1) = F(min(n, c(k) + budget)),   c(0) = 0,

where F(q) counts fillable activities among the first q.  Activities that
cannot be filled keep their places in the window, so none behind the first
``budget`` of them is ever requested; only those before can have a run.  Instead of
running that recurrence sequentially per athlete, it is solved for all
athletes at once by pointer doubling: jump tables for 1, 2, 4, ... runs are
built with self-joins (each level checkpointed to cut lineage) until longer
jumps lead no further, and every
activity finds its run by binary lifting.  All steps are joins keyed by
(athlete, count); no athlete's rows are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .. import rules as R
from .ingest import feed_order
from .ranking import positions_within


def calorie_backfill_rounds(cached: DataFrame, ok: DataFrame, best_details: DataFrame,
                            budget: int = R.DETAIL_BUDGET) -> DataFrame:
    """One row per initially open activity of an ok athlete: ``filled_round``
    (null if never filled) and the athlete's ``rounds`` (including the final
    run that fills nothing)."""
    open_rows = (cached.filter(F.col("cached_calories") == 0).join(ok, "athlete_id", "left_semi")
                 .join(best_details, ["athlete_id", "activity_id"], "left")
                 .withColumn("_fill", F.coalesce(F.col("has_detail") & (F.col("detail_calories") > 0), F.lit(False)))
                 .select("athlete_id", "activity_id", "start_date_local", "_fill"))
    ranked = positions_within(open_rows, ["athlete_id"], feed_order(), out="pos",
                              sums={"fcount": F.col("_fill").cast("long")}).checkpoint()
    stats = ranked.groupBy("athlete_id").agg(F.max("pos").alias("n"))
    within_reach = ranked.filter(F.col("pos") - F.col("fcount") <= budget)

    # F(q) for every q in reach and the counts c at which a run can start.
    prefix = within_reach.select("athlete_id", F.col("pos").alias("q"), F.col("fcount").alias("fq")).unionByName(
        stats.select("athlete_id", F.lit(0).alias("q"), F.lit(0).cast("long").alias("fq")))
    starts = within_reach.filter(F.col("_fill")).select("athlete_id", F.col("fcount").alias("c")).unionByName(
        stats.select("athlete_id", F.lit(0).cast("long").alias("c")))
    step = (starts.join(stats, "athlete_id")
            .withColumn("q", F.least(F.col("n"), F.col("c") + budget))
            .join(prefix, ["athlete_id", "q"])
            .select("athlete_id", "c", F.col("fq").alias("to")))
    jumps, longer = [], step.withColumn("_on", F.lit(True)).checkpoint()
    while not jumps or not longer.filter("_on").isEmpty():
        jumps.append(longer.drop("_on"))
        prev = jumps[-1]
        longer = (prev.alias("a").join(prev.alias("b"), (F.col("a.athlete_id") == F.col("b.athlete_id"))
                                       & (F.col("a.to") == F.col("b.c")))
                  .select(F.col("a.athlete_id").alias("athlete_id"), F.col("a.c").alias("c"), F.col("b.to").alias("to"),
                          (F.col("b.to") > F.col("a.to")).alias("_on")).checkpoint())

    def lift(targets: DataFrame) -> DataFrame:
        """Smallest k with c(k) >= target: binary lifting from c = 0."""
        state = targets.withColumn("cur", F.lit(0).cast("long")).withColumn("k", F.lit(0).cast("long"))
        for level in range(len(jumps) - 1, -1, -1):
            j = jumps[level].select("athlete_id", F.col("c").alias("cur"), F.col("to").alias("_to"))
            state = (state.join(j, ["athlete_id", "cur"], "left")
                     .withColumn("_go", F.col("_to") < F.col("target"))
                     .withColumn("k", F.when(F.col("_go"), F.col("k") + (1 << level)).otherwise(F.col("k")))
                     .withColumn("cur", F.when(F.col("_go"), F.col("_to")).otherwise(F.col("cur")))
                     .drop("_to", "_go"))
            if level % 4 == 0:
                state = state.checkpoint()
        return state

    top = jumps[-1].filter(F.col("c") == 0).select("athlete_id", F.col("to").alias("fixed"))
    done = lift(top.select("athlete_id", F.col("fixed").alias("target")).filter(F.col("target") > 0))
    rounds = (stats.select("athlete_id").join(done.select("athlete_id", "k"), "athlete_id", "left")
              .select("athlete_id", (F.coalesce(F.col("k") + 1, F.lit(0)) + 1).cast("int").alias("rounds")))
    fillable = (within_reach.filter(F.col("_fill")).join(top, "athlete_id")
                .filter(F.col("fcount") <= F.col("fixed"))
                .select("athlete_id", "activity_id", F.col("fcount").alias("target")))
    filled = lift(fillable).select("athlete_id", "activity_id", (F.col("k") + 1).cast("int").alias("filled_round"))
    return (ranked.select("athlete_id", "activity_id").join(filled, ["athlete_id", "activity_id"], "left")
            .join(rounds, "athlete_id").select("athlete_id", "activity_id", "filled_round", "rounds"))
