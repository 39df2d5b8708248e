"""Session helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state put their files below this
    folder. The setting is read from the session and never invented here: a
    cluster must name a folder every executor can reach.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read from there.

    For rows that a job passes over several times: they are computed once, each
    pass reads only its own columns, and a lost executor costs one file scan.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
