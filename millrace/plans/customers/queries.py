"""Queries on the nightly snapshots in ``customer_snapshots`` and the accounts in ``raw_customer_data``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import EPOCH, since_epoch
from millrace.operators.columns import mask_columns, union_by_name
from millrace.operators.profile import profile
from millrace.operators.runs import iter_runs
from millrace.sources.tables import load_table
from millrace.storage.scratch import new_scratch_path
from millrace.storage.tables import VersionedTable

_ROW_KEY = []


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_snapshots")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the account table's columns (null counts, distinct counts and lengths) without exposing values."""
    return profile(load_table(spark, data_dir, "raw_customer_data"))
