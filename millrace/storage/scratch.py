"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path below the shared folder that ``spark.checkpoint.dir`` names.

    A session in one process without that setting gets a temporary folder. A cluster must name one, because
    its executors cannot see each other's disks. Like Spark's own checkpoints, the folders are
    grouped by application and stay until whoever runs the cluster expires them.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _get_process_temp_dir()
    return f"{root.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. Using Parquet also gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _get_process_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='millrace-')}"
