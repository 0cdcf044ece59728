"""Tables that are replaced as a whole: each new version is written completely
beside the old one, and becomes the table when its number is noted.

A job that stops before that leaves the old version in place.  Old versions
stay readable for jobs that still use them; clearing them is left to the owner
of the folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _noted(spark: SparkSession, root: str):
    """The newest noted version of the table at ``root``, None when there is none."""
    try:
        notes = spark.read.schema("number long, path string").json(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return notes.orderBy("number", "path", ascending=False).first()


def read_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The table at ``root`` as last replaced, None before its first version."""
    noted = _noted(spark, root)
    return spark.read.parquet(f"{root}/{noted.path}") if noted else None


def write_version(rows: DataFrame, root: str) -> str:
    """Write ``rows`` as a complete new version beside the current one, which
    they may be computed from.  Returns its name for ``switch_version``."""
    name = f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{name}")
    return name


def switch_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Make a written version the table at ``root`` and return it."""
    noted = _noted(spark, root)
    note = spark.range(1).selectExpr(f"{noted.number + 1 if noted else 1}L AS number", f"'{name}' AS path")
    note.write.mode("append").json(f"{root}/versions")
    return spark.read.parquet(f"{root}/{name}")
