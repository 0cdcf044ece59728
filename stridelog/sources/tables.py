"""Load the input tables of a data folder (one parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def activity_rows(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "activity_rows")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "feed_pages")


def activity_details(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "activity_details")


def athletes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "athletes")


def gear_catalog(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "gear_catalog")


def gear_periods(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "gear_periods")


def gear_retirements(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "gear_retirements")


def athlete_goals(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "athlete_goals")


def sport_types(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "sport_types")
