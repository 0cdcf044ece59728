"""Spark session defaults and the shared work folder.

Jobs that must cut lineage or stage intermediate tables write under the
folder named by ``spark.checkpoint.dir``, which on a cluster is a shared
file system visible to every executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins at run
# time (small sides become broadcasts only after their real size is known,
# skewed partitions of sort-merge joins are split) and coalesces small
# shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the frames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "stridelog",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (overridable by ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A cluster must name one that every executor can reach.  Only a session
    whose executors run inside this very process gets a fresh local folder
    when none is set."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder "
                                   "(HDFS, S3, ...) that every executor can reach")
            root = tempfile.mkdtemp(prefix="stridelog-")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint folder for one run of one job."""
    return f"{ensure_checkpoint_dir(spark)}/stridelog-work/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write the rows of ``df`` to the shared checkpoint folder once, for the
    several branches of a job that read them.  A lost executor re-reads the
    files instead of recomputing what lies upstream."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_copy(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of ``df`` as compressed files below the checkpoint folder, for a
    job that reads wide rows more than once.  They are removed at the end of the block."""
    spark = df.sparkSession
    path = work_path(spark, "copy")
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
