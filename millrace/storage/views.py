"""Incremental view maintenance for a join between an append-only fact table and a changing dimension.

A refresh joins new facts to the dimension, and rejoins existing facts only if the dimension rows for their key
changed. Nothing else is recomputed or rewritten, and existing facts are not read unless a key changed.

The dimension is also stored incrementally. Changes are detected by comparing key range digests, and rows are
prefiltered by fact key before the join. A refresh therefore scans the dimension but does not shuffle or write all of it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.changes import copy_changes
from millrace.operators.columns import select_columns, union_by_name
from millrace.operators.digests import changed_groups, hash_ranges, split_old_and_new
from millrace.operators.merge import prefilter_by_incoming_keys, filter_by_keys
from millrace.operators.widening import (
    get_column_types,
    needed_widenings,
    widen_columns,
)
from millrace.storage.keyed import GroupedTable
from millrace.storage.scratch import materialize
from millrace.storage.tables import BATCH_COLUMN, HistoryTable, VersionedTable

# Number of key ranges used to diff the dimension, which caps the number of digests each task shuffles.
DIGEST_RANGES = 1 << 16


class JoinView:
    """A materialized view of ``join(facts, dimension)``, with the full ``facts`` history and a change feed.

    ``join`` may be any function that processes each fact independently, preserves its ``keys``, and uses only
    the dimension rows with those keys. Null keys never match. Duplicate keys are allowed on both sides.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str],
        join: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.keys, self.join = list(keys), join
        self.facts = HistoryTable(spark, folder, name, cluster_by=keys)
        self.joined = GroupedTable(spark, folder, f"{name}_enriched", keys)
        self.dimension = GroupedTable(spark, folder, f"{name}_dimension_rows", keys)
        self._revisions = VersionedTable(spark, folder, f"{name}_revisions")
        self._feed = HistoryTable(spark, folder, f"{name}_changes")

    def refresh(
        self, facts_df: DataFrame, dimension_df: DataFrame, batch_id: int
    ) -> None:
        """Append ``facts_df`` and update the view against ``dimension_df``, a full snapshot of the current dimension.

        Batch IDs must be increasing, and replaying a batch is a no-op. A batch is committed once its facts are
        stored. If it is interrupted after that, the next call completes it first. Columns can be added or
        widened as in any ``HistoryTable``, and a column dropped from the dimension is null from then on.
        """
        self._finish()
        last_batch_id = self.facts.last_batch()
        if last_batch_id is None or batch_id > last_batch_id:
            self._revisions.publish(self._revised(dimension_df), batch_id)
            self.facts.append(facts_df, batch_id)
            self._finish()
        elif not self.facts.has(batch_id):
            raise ValueError(f"Batch {batch_id} comes after batch {last_batch_id}")

    def current(self) -> DataFrame | None:
        """Return all facts joined to the latest dimension, or None before the first refresh."""
        return self.joined.current()

    def changes(self, batch_alias: str = "batch") -> DataFrame | None:
        """Return the distinct rows whose count changed in each batch, with the delta in ``copies_change``."""
        feed_df = self._feed.numbered()
        return feed_df and feed_df.select(
            col(BATCH_COLUMN).alias(batch_alias), "*"
        ).drop(BATCH_COLUMN)

    def _revised(self, current_df: DataFrame) -> DataFrame:
        """Return the previous and current dimension rows for each changed key."""
        if previous_df := self.dimension.current():
            types = get_column_types(previous_df) | needed_widenings(
                previous_df, current_df
            )
            previous_df = widen_columns(previous_df, types)
            current_df = widen_columns(current_df, types)
        return changed_groups(
            previous_df, current_df, self.keys, hash_ranges(self.keys, DIGEST_RANGES)
        )

    def _finish(self) -> None:
        batch_id = self.facts.last_batch()
        completed_batch_id = self._feed.last_batch()
        if batch_id == completed_batch_id:
            return
        new_facts_df = self.facts.read([batch_id])
        dim_changes_df = self._revisions.read(batch_id)
        old_dim_df, new_dim_df = split_old_and_new(dim_changes_df)
        changed_keys_df = select_columns(dim_changes_df, self.keys).limit(0)
        affected_facts_df = new_facts_df.limit(0)
        if completed_batch_id is None:
            self.dimension.replace(changed_keys_df, new_dim_df, batch_id)
            # On the initial load every dimension row is new, but there are no existing facts to rejoin.
            new_dim_df = new_dim_df.limit(0)
        elif not dim_changes_df.isEmpty():
            changed_keys_df = select_columns(dim_changes_df, self.keys).distinct()
            self.dimension.replace(changed_keys_df, new_dim_df, batch_id)
            existing_facts_df = (
                self.facts.numbered()
                .filter(col(BATCH_COLUMN) < batch_id)
                .drop(BATCH_COLUMN)
            )
            affected_facts_df = materialize(
                filter_by_keys(existing_facts_df, changed_keys_df, self.keys)
            )
        lookup_df = materialize(
            prefilter_by_incoming_keys(
                self.dimension.current(), new_facts_df, self.keys
            )
        )
        added_df = self.joined.replace(
            changed_keys_df,
            union_by_name(
                self.join(new_facts_df, lookup_df),
                self.join(affected_facts_df, new_dim_df),
            ),
            batch_id,
        )
        self._feed.append(
            copy_changes(self.join(affected_facts_df, old_dim_df), added_df), batch_id
        )
        for history in (self.facts, self._feed):
            history.merge_tiers()
