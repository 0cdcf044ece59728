"""Learned estimates with Spark ML (distributed, JVM-side tree ensembles).

Hold-out rows (start second divisible by 5) never reach training, so the
reported hold-out error is an honest estimate.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, functions as F

from ..session import stage

SNAPSHOT_TYPES = ["Wandelen", "Hardlopen", "Fietsrit", "Virtuele fietsrit", "Zwemmen", "Training", "Krachttraining"]
MISSING = -1.0
TASK_ROWS = 100_000


def holdout_flag(ts_col) -> F.Column:
    return (F.second(ts_col) % 5) == 0


def _dealt_out(train: DataFrame) -> DataFrame:
    """Training keeps its rows in memory and reads them once per tree level, one
    partition per task.  More rows than ``TASK_ROWS`` are dealt over more
    partitions, so that a task's share grows neither with the table nor with one athlete."""
    parts = math.ceil(train.count() / TASK_ROWS)
    return train.repartition(max(parts, train.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else train


def _numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls become MISSING with an indicator column, so trees can split on absence."""
    out = df
    for c in cols:
        out = (out.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(MISSING)))
               .withColumn(f"_m_{c}", F.col(c).isNull().cast("double")))
    return out


def calorie_estimator(clean: DataFrame, seed: int = 7) -> DataFrame:
    """Predict calories from the other clean measures for every row; rows
    with calories > 0 are the labelled set."""
    numeric = ["distance_km", "moving_s", "elevation_m", "avg_speed_kmh", "avg_hr", "avg_watts"]
    base = (stage(clean).withColumn("hour", F.hour("started_at")).withColumn("month", F.month("started_at"))
            .withColumn("labelled", F.col("calories") > 0)
            .withColumn("holdout", F.col("labelled") & holdout_flag(F.col("started_at"))))
    feats = _numeric(base, numeric)
    inputs = [f"_f_{c}" for c in numeric] + [f"_m_{c}" for c in ("avg_hr", "avg_watts")] + \
             ["hour", "month", "_kinds"]
    pipeline = Pipeline(stages=[
        # Types are free text from the API, so their number has no bound.
        FeatureHasher(inputCols=["category", "activity_type"], outputCol="_kinds", numFeatures=128),
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        GBTRegressor(featuresCol="_features", labelCol="calories", predictionCol="_pred",
                     maxIter=30, maxDepth=6, stepSize=0.2, seed=seed),
    ])
    train = feats.filter(F.col("labelled") & ~F.col("holdout"))
    model = pipeline.fit(_dealt_out(train))
    scored = model.transform(feats)
    return scored.select("athlete_id", "started_at", "category", "calories", "holdout",
                         F.greatest(F.col("_pred"), F.lit(0.0)).alias("predicted_calories"))


def activity_type_classifier(clean: DataFrame, labels: list[str] = SNAPSHOT_TYPES, seed: int = 7) -> DataFrame:
    """Predict the snapshot activity type from distance, time, elevation,
    heart rate, watts and start hour only."""
    numeric = ["distance_km", "moving_s", "elevation_m", "avg_hr", "avg_watts"]
    base = (stage(clean).filter(F.col("activity_type").isin(*labels))
            .withColumn("hour", F.hour("started_at").cast("double"))
            .withColumn("holdout", holdout_flag(F.col("started_at"))))
    feats = _numeric(base, numeric)
    inputs = [f"_f_{c}" for c in numeric] + [f"_m_{c}" for c in ("avg_hr", "avg_watts")] + ["hour"]
    label_model = StringIndexerModel.from_labels(sorted(labels), "activity_type", "_label")
    pipeline = Pipeline(stages=[
        label_model,
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                               numTrees=40, maxDepth=12, maxBins=64, seed=seed),
        IndexToString(inputCol="_pred", outputCol="predicted_type", labels=label_model.labels),
    ])
    model = pipeline.fit(_dealt_out(feats.filter(~F.col("holdout"))))
    return model.transform(feats).select("athlete_id", "started_at", "activity_type", "holdout", "predicted_type")
