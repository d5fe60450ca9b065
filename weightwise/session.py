"""Where jobs keep intermediate tables and finished reports.

Intermediate tables and reports go to the shared folder named by the cluster's
``spark.checkpoint.dir`` setting, so that they survive the loss of any executor
and cut long lineages.  Only a local-mode session with no such setting gets a
private scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and reports.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the context).
    A local-mode session without one gets a fresh scratch folder; on a cluster
    a missing setting is an error, because machine-local folders are not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weightwise-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def unique_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, never-used path below the work root, e.g. ``<root>/reports/name-<id>``."""
    return f"{work_root(spark)}/{kind}/{name}-{uuid.uuid4().hex[:12]}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used for tables that several reports reuse: the written copy survives
    executor loss and later reads prune columns and push filters into it.
    """
    spark = df.sparkSession
    path = unique_path(spark, "stage", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
