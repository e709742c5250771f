"""Tests for versioned tables, history tables and the scratch directory."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from millrace.storage import tables
from millrace.storage.scratch import materialize, new_scratch_path
from millrace.storage.tables import HistoryTable, VersionedTable
from tests.comparing import assert_rows


def test_versioned_table_distinguishes_empty_and_missing_versions(
    spark, table, tmp_path
):
    writer, reader = (VersionedTable(spark, str(tmp_path), "t") for _ in range(2))
    assert reader.latest() is None
    writer.publish(table("a int", (1,)), 9)
    writer.publish(table("b string"))
    assert reader.versions() == [9, 10]
    assert reader.latest().dtypes == [("b", "string")] and reader.latest().isEmpty()
    assert_rows(reader.latest(back=1), [(1,)])
    assert_rows(reader.before(10), [(1,)])
    assert reader.latest(back=2) is None and reader.before(9) is None


def test_failed_write_is_not_visible_and_retry_is_idempotent(spark, table, tmp_path):
    history = HistoryTable(spark, str(tmp_path), "t")
    history.append(table("a int", (1,)), 0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        history.append(
            spark.range(8).selectExpr("int(IF(id < 7, id, raise_error('lost'))) AS a"),
            1,
        )
    # Simulate a write that produced data files but no _SUCCESS marker.
    uncommitted_writer = table("a int", (99,)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{history.root}/1_stopped")
    assert_rows(history.read(), [(1,)])
    history.append(table("a int", (2,)), 1)
    assert_rows(history.append(table("a int", (3,)), 1), [(2,)])
    assert_rows(history.read(), [(1,), (2,)])


def test_history_table_merges_schemas_across_batches(spark, table, tmp_path):
    for batch_df in (
        table("a int, b string", (1, "x")),
        table("a bigint, c int", (2**40, 3)),
    ):
        HistoryTable(spark, str(tmp_path), "t").append(batch_df)
    assert_rows(
        HistoryTable(spark, str(tmp_path), "t").read().select(*"abc"),
        [(1, "x", None), (2**40, None, 3)],
    )


def test_compaction_preserves_rows_and_batch_ids(spark, table, tmp_path):
    history = HistoryTable(spark, str(tmp_path), "t")
    for batch_id in (0, 2, 3):
        history.append(table("a int", (batch_id,), (batch_id,)), batch_id)
    with pytest.raises((PySparkException, Py4JJavaError)):
        history.compact(
            rewrite=lambda df: df.selectExpr(
                "int(IF(a < 3, a, raise_error('lost'))) AS a"
            )
        )
    assert history.read().count() == 6
    history.compact()
    assert len(history.read().inputFiles()) == 1
    for batch_id in (2, 1, None):
        history.append(table("a int", (batch_id,)), batch_id)
    history.compact(file_bytes=700)
    assert_rows(history.batches(), zip(range(5)))
    assert len(history.read().inputFiles()) > 1
    assert_rows(history.read(), zip([0, 0, 1, 2, 2, 3, 3, None]))
    assert_rows(history.read([1, 2, 9]), zip([1, 2, 2]))


def test_tiered_compaction_has_logarithmic_write_amplification_and_skips_full_files(
    spark, tmp_path
):
    history = HistoryTable(spark, str(tmp_path), "t")
    history.open_with(
        spark.range(30_000, numPartitions=2).selectExpr("-abs(xxhash64(id)) AS id")
    )
    full_files = set(history.read().inputFiles())
    for batch_id in range(200):
        history.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        history.merge_tiers(file_bytes=200_000)
    rewritten_ids = pq.read_table(list(tmp_path.glob("t/merged/*/rows/*.parquet")))[
        "id"
    ].to_pylist()
    assert min(rewritten_ids) == 0 and max(Counter(rewritten_ids).values()) <= math.log(
        200, tables.TIER_PARTS
    )
    current_files = set(history.read().inputFiles())
    assert full_files < current_files and len(current_files) < 3 * tables.TIER_PARTS
    assert_rows(history.append(spark.range(5), 77), [(77,)])
    assert_rows(history.read().filter("id >= 0"), zip(range(200)))


def test_skewed_clustering_key_is_spread_across_tasks(spark, tmp_path, as_if_huge):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "greatest(id, 1500) AS key"
    )
    stored_df = HistoryTable(spark, str(tmp_path), "t", cluster_by=["key"]).append(df)
    assert_rows(stored_df, df.collect())
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 500
    )


def test_catch_up_skips_already_merged_batches(spark, table, tmp_path):
    target_table = VersionedTable(spark, str(tmp_path), "t")
    batches = [(batch_id, table("a int", (batch_id,))) for batch_id in (1, 2, 3)]
    for available_batches in (batches[:2], batches, batches[1:]):
        result_df = target_table.catch_up(
            available_batches, lambda acc, df: df if acc is None else acc.union(df)
        )
    assert_rows(result_df, [(1,), (2,), (3,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "step")
