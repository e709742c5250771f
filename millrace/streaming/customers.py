"""Change data capture from a stream of full table snapshots."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.frames import create_empty_df
from millrace.functions.times import timestamp_literal
from millrace.plans.customers.snapshots import CUSTOMER_KEY, TAKEN_AT, change_log
from millrace.storage.tables import HistoryTable, VersionedTable
from millrace.streaming.batches import run_batches

RANGE_ROWS = 32


def append_change_feed(
    spark: SparkSession,
    *,
    snapshot_stream: DataFrame,
    tables_dir: str,
    keys: Sequence[str] = CUSTOMER_KEY,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Append each incoming snapshot's inserts, updates and deletes to the change feed.

    Snapshots must arrive complete and oldest first. A batch may contain any number of snapshots and is still
    processed in one pass. Only its latest snapshot is stored, as the baseline for the next batch.

    Keys are hashed into ranges of about ``range_rows`` rows, and only ranges whose digests differ are compared.
    This pays off when far fewer than one in ``range_rows`` rows change. Set it to 0 to compare all rows.
    """
    change_feed = HistoryTable(spark, tables_dir, "change_feed")
    last_snapshot = VersionedTable(spark, tables_dir, "last_snapshot")

    def capture_changes(snapshots_df: DataFrame, batch_id: int) -> None:
        min_taken_at, max_taken_at = snapshots_df.agg(
            F.min(TAKEN_AT), F.max(TAKEN_AT)
        ).first()
        if min_taken_at is None:
            return
        previous_df = last_snapshot.before(batch_id)
        if (
            previous_df is not None
            and previous_df.select(TAKEN_AT).first()[0] >= min_taken_at
        ):
            raise ValueError(f"The snapshot of {min_taken_at} arrived late or in parts")
        num_ranges = (
            previous_df and range_rows and ceil(previous_df.count() / range_rows)
        )
        change_feed.append(
            change_log(snapshots_df, keys, previous_df, num_ranges), batch_id
        )
        last_snapshot.publish(
            snapshots_df.filter(col(TAKEN_AT) == timestamp_literal(max_taken_at)),
            batch_id,
        )
        change_feed.merge_tiers()

    run_batches(snapshot_stream, change_feed.root, capture_changes)
    return change_feed.read() or change_log(
        create_empty_df(spark, snapshot_stream.schema), keys
    )
