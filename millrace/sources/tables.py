"""Load Parquet tables by name."""

from pyspark.sql import DataFrame, SparkSession

from millrace.storage.paths import get_size_bytes

REPARTITION_BYTES_PER_CORE = 32 * 1024 * 1024


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    Set ``spread`` when rows are expensive to process. The table is then repartitioned if it is too
    small for its scan to use every core. Larger tables are never repartitioned.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and get_size_bytes(spark, path) < num_cores * REPARTITION_BYTES_PER_CORE:
        return df.repartition(num_cores)
    return df
