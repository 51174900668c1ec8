"""Shared scratch space for jobs that write intermediate or output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write their own tables only below this folder, so that a
    lost executor never takes a needed file with it.  On a cluster the setting is
    required.  A local session without it (a single machine, where every task
    shares the disk) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor shares"
            )
        path = tempfile.mkdtemp(prefix="run-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/larder/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared space and read it back.

    This cuts the lineage of iterative plans and pins results whose recomputation
    would be non-deterministic (such as freshly assigned ids), so that a task retried
    after an executor loss reads the same rows.
    """
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Number of tasks for Python-heavy steps: the session's shuffle partition count.

    Those steps shuffle into exactly this many partitions, so adaptive execution does
    not merge small-but-expensive partitions into a few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
