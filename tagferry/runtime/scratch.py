"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the session's `spark.checkpoint.dir`.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="tagferry-")).as_uri()
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/tagferry/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to scratch storage and reading it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
