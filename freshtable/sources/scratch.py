"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from freshtable.sources.parquet import write_and_reread


def scratch_location(spark: SparkSession, label: str) -> str:
    """An unused location below the folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/freshtable/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space once and read it back, truncating its lineage."""
    return write_and_reread(df, scratch_location(df.sparkSession, label))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="freshtable-"))
    return sc.getCheckpointDir()
