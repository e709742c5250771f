"""Tests for sessionization boundary cases and global ordering across partitions."""

from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from millrace.operators.ordering import (
    FILE_GROUP,
    sort_for_write,
    number_rows,
    number_stored_rows,
)
from tests.comparing import assert_rows

EVENT_SCHEMA = (
    "event_id string, event_time timestamp_ntz, user_id string, user_action string"
)


def test_row_numbers_are_consecutive_across_partitions_and_files(
    spark, as_if_huge, configure
):
    configure({"spark.sql.files.maxRecordsPerFile": "15"})
    numbered_df = number_rows(spark.range(500).repartition(3), [desc("id")])
    assert_rows(numbered_df, enumerate(reversed(range(500)), 1))


def test_sorted_files_are_balanced_with_skewed_sort_key(spark, as_if_huge, tmp_path):
    path = str(tmp_path / "sorted")
    df = spark.range(0, 14_000, 1, 20).selectExpr("IF(id % 2 = 0, 5000, id) AS value")
    sort_for_write(df, ["value"]).write.parquet(path, partitionBy=FILE_GROUP)
    values_per_file = [
        pq.read_table(file)["value"].to_pylist()
        for file in sorted(Path(path).glob("*/part-*"))
    ]
    values_in_file_order = sum(values_per_file, [])
    assert values_in_file_order == sorted(values_in_file_order)
    assert max(map(len, values_per_file)) < 3_500
    assert_rows(
        number_stored_rows(spark.read.parquet(path)).drop(FILE_GROUP),
        enumerate(values_in_file_order, 1),
    )
