"""Parquet tables with atomic, idempotent writes.

A table is a directory of numbered Parquet datasets. Each write attempt goes to a new directory,
``<number>_<attempt>``, and is committed once Spark writes its ``_SUCCESS`` marker. Readers never
see partial writes, retrying a committed number is a no-op, and nothing is ever deleted.
A table supports one writer at a time. Its ``options`` go to the Parquet writer and are not needed for reads.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from math import ceil, floor, log
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

from millrace.frames import create_literal_df
from millrace.functions.names import quoted
from millrace.operators.widening import (
    get_column_types,
    needed_widenings,
    needs_rewrite,
    widen_columns,
)
from millrace.storage.paths import (
    get_size_and_file_count,
    glob_paths,
    read_text,
    write_text,
)

logger = logging.getLogger(__name__)

# Streaming batch IDs start at 0, so a history table's initial load uses the preceding ID.
INITIAL_BATCH_ID = -1
# Hidden column that holds each row's batch ID in a history table.
BATCH_COLUMN = "_batch"
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Number of similarly sized parts that triggers compaction into a single part.
TIER_PARTS = 8
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Write options for tables that are mostly raw text and hexadecimal IDs, which Snappy compresses poorly.
TEXT_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

Rewrite = Callable[[DataFrame], DataFrame]


class _NumberedDatasets:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = f"{folder.rstrip('/')}/{name}"
        self._options = {**(options or {}), **SUCCESS_MARKER_OPTIONS}
        self._schemas: dict[str, StructType] = {}

    def _finished(self, base_dir: str | None = None) -> dict[int, str]:
        """Return the directory of each committed dataset, keyed and sorted by dataset number."""
        base_dir, folders = base_dir or self.root, {}
        for marker in sorted(glob_paths(self.spark, f"{base_dir}/*_*/_SUCCESS")):
            name = _basename(marker.removesuffix("/_SUCCESS"))
            folders.setdefault(int(name.partition("_")[0]), f"{base_dir}/{name}")
        return dict(sorted(folders.items()))

    def _scan(
        self, folders: Iterable[str | None], like: str | None = None
    ) -> DataFrame | None:
        """Read the datasets with the schema of ``like`` (default: the last one), or return None if there are none."""
        paths = [folder for folder in folders if folder]
        if not paths:
            return None
        if (like := like or paths[-1]) not in self._schemas:
            self._schemas[like] = self.spark.read.parquet(like).schema
        return self.spark.read.schema(self._schemas[like]).parquet(*paths)

    def _write(self, df: DataFrame, base_dir: str, number: int) -> str:
        folder = f"{base_dir}/{number}_{uuid4().hex}"
        self._store(df, folder)
        logger.info("Stored %s", folder)
        return folder

    def _store(self, df: DataFrame, folder: str) -> None:
        df.write.options(**self._options).parquet(folder)
        self._schemas[folder] = df.schema


class VersionedTable(_NumberedDatasets):
    """A table that stores each version as a full snapshot.

    Reading an empty version returns an empty DataFrame. Reading a missing version returns ``None``.
    """

    def versions(self) -> list[int]:
        """Return all version numbers, oldest first."""
        return list(self._finished())

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the given version (default: the next one) and return the stored snapshot."""
        folders = self._finished()
        if version is None:
            version = max(folders, default=INITIAL_BATCH_ID) + 1
        return self._scan([folders.get(version) or self._write(df, self.root, version)])

    def read(self, version: int) -> DataFrame | None:
        """Read the given version."""
        return self._scan([self._finished().get(version)])

    def latest(self, back: int = 0) -> DataFrame | None:
        """Read the latest version, or the one ``back`` versions before it."""
        return self._scan(list(reversed(self._finished().values()))[back : back + 1])

    def before(self, version: int) -> DataFrame | None:
        """Read the latest version older than ``version``."""
        return self._scan(
            [folder for number, folder in self._finished().items() if number < version][
                -1:
            ]
        )

    def catch_up(
        self,
        inputs: Iterable[tuple[int, DataFrame]],
        merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> DataFrame | None:
        """Publish ``merge(stored_df, df)`` for each ``(version, df)`` newer than the latest stored version.

        Inputs must be ordered oldest first, so a restart resumes after the last committed version.
        """
        folders = self._finished()
        latest_version = max(folders, default=None)
        stored_df = self._scan([folders.get(latest_version)])
        for version, df in inputs:
            if latest_version is None or version > latest_version:
                stored_df = self.publish(merge(stored_df, df), version)
        return stored_df


class HistoryPart(NamedTuple):
    """A ``folder`` under the table root that holds one batch, or a subset of the batches ``first`` to ``last``.

    ``weight`` is the size in bytes of its batches when they were appended, and ``size`` is its current size.
    """

    folder: str
    first: int
    last: int
    weight: int | None = None
    size: int | None = None
    files: int | None = None

    def is_full(self, file_bytes: int) -> bool:
        """Return whether the files average at least half of ``file_bytes`` and so need no compaction."""
        return 2 * self.size >= file_bytes * max(self.files, 1)


class _HistoryManifest(NamedTuple):
    """Table state: the append directory (``home``), compaction count (``merges``) and active ``parts``, newest last."""

    home: str
    merges: int
    parts: list[HistoryPart]


class HistoryTable(_NumberedDatasets):
    """An append-only table of batches. Each append writes only its own rows.

    Compaction creates a new directory under ``merged`` that holds the selected parts' rows in a few files,
    their batch IDs, and a manifest that also lists the untouched parts. Only the latest such directory is read.
    If ``cluster_by`` is set, each part is sorted by those columns to enable data skipping.
    """

    hidden = (BATCH_COLUMN,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        cluster_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder, name, options)
        self._cluster_by = [quoted(column) for column in cluster_by]

    def batches(self) -> DataFrame:
        """Return all batch IDs in the column ``BATCH_COLUMN``."""
        return self._batches(self._contents().parts)

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID."""
        return max((part.last for part in self._contents().parts), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed, even if it is empty."""
        return self._holds(self._contents().parts, batch_id)

    def parts(self) -> list[HistoryPart]:
        """Return the active parts with their sizes. Rows in other directories have been compacted into these."""
        return self._measured(self._contents().parts)

    def open_with(self, df: DataFrame) -> None:
        """Write the table's initial load, unless a previous run already has."""
        self._add(df, INITIAL_BATCH_ID)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` as the given batch (default: the next one) and return the stored batch.

        Schema evolution is supported: new columns are added, and missing columns are filled with nulls.
        Mismatched types are widened; widening from bigint to double rewrites the table once.
        If widening would change any value, ``IncompatibleSchemaError`` is raised before anything is written.
        Appending an already committed batch is a no-op.
        """
        return self.read([self._add(df, batch_id)])

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame | None:
        """Read all rows or only the given batches, compacted or not. Return None before the first batch."""
        df = self.numbered(batch_ids)
        return df and df.drop(*self.hidden)

    def numbered(self, batch_ids: Iterable[int] | None = None) -> DataFrame | None:
        """Return the same rows as ``read``, including the ``hidden`` columns."""
        parts = self._contents().parts
        if batch_ids is None or not parts:
            return self._scan(map(self._folder, parts))
        batch_ids = list(batch_ids)
        candidate_parts = [
            part
            for part in parts
            if any(part.first <= batch_id <= part.last for batch_id in batch_ids)
        ]
        df = self._scan(
            map(self._folder, candidate_parts or parts[-1:]),
            like=self._folder(parts[-1]),
        )
        return df.filter(col(BATCH_COLUMN).isin(batch_ids))

    def merge_tiers(
        self, rewrite: Rewrite | None = None, file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Run size-tiered compaction on each tier with at least ``TIER_PARTS`` parts. Call after every append.

        Compaction promotes rows by at least one tier, so write amplification and the number of small parts
        listed per read are both logarithmic. Parts with full-size files are skipped unless a ``rewrite`` is
        given, since it may shrink them. ``rewrite`` receives the ``numbered`` rows of an arbitrary subset of batches.
        """
        while len(parts := self._contents().parts) >= TIER_PARTS:
            parts, tiers = self._measured(parts), defaultdict(list)
            for part in parts:
                if rewrite or not part.is_full(file_bytes):
                    tiers[floor(log(part.weight, TIER_PARTS))].append(part)
            to_compact = next(
                (
                    tiers[tier]
                    for tier in sorted(tiers)
                    if len(tiers[tier]) >= TIER_PARTS
                ),
                None,
            )
            if not to_compact:
                return
            self._merge(
                to_compact,
                [part for part in parts if part not in to_compact],
                rewrite,
                file_bytes,
            )

    def compact(
        self, file_bytes: int = TARGET_FILE_BYTES, rewrite: Rewrite | None = None
    ) -> None:
        """Compact parts with small files into files of about ``file_bytes``, or apply ``rewrite`` to all rows."""
        parts = self.parts()
        retained_parts = (
            [] if rewrite else [part for part in parts if part.is_full(file_bytes)]
        )
        to_compact = (
            parts
            if rewrite
            else [part for part in parts if not part.is_full(file_bytes)]
        )
        if to_compact and (
            rewrite
            or len(to_compact) > 1
            or to_compact[0].files > ceil(to_compact[0].size / file_bytes)
        ):
            self._merge(to_compact, retained_parts, rewrite, file_bytes)

    def _add(self, df: DataFrame, batch_id: int | None) -> int:
        base_dir, _, parts = self._contents()
        if batch_id is None:
            batch_id = max((part.last for part in parts), default=INITIAL_BATCH_ID) + 1
        if not self._holds(parts, batch_id):
            if stored_df := self._scan(map(self._folder, parts[-1:])):
                if not set(df.dtypes) <= set(stored_df.dtypes):
                    types = self._make_room(df, batch_id)
                    df = widen_columns(df, types)
                    stored_df = widen_columns(stored_df, types)
                    base_dir = self._contents().home
                df = df.unionByName(
                    stored_df.drop(*self.hidden).limit(0), allowMissingColumns=True
                )
            self._write(
                df.withColumn(BATCH_COLUMN, lit(batch_id).cast("bigint")),
                base_dir,
                batch_id,
            )
        return batch_id

    def _make_room(self, df: DataFrame, batch_id: int) -> dict[str, DataType]:
        """Prepare the table for a batch with a different schema, and return the existing columns' target types."""
        stored_df = self.read()
        widenings = needed_widenings(stored_df, df)
        added_columns = {name.lower() for name in df.columns} - {
            name.lower() for name in stored_df.columns
        }
        if any(
            self._needs_rewrite(stored_df.schema[name], target_type)
            for name, target_type in widenings.items()
        ):
            self.compact(rewrite=lambda table_df: widen_columns(table_df, widenings))
        elif (widenings or added_columns) and batch_id < self.last_batch():
            # The last part defines the table schema. After any compaction, even an out-of-order batch becomes the last part.
            smallest_part, *retained_parts = sorted(
                self.parts(), key=lambda part: part.size
            )
            self._merge([smallest_part], retained_parts, None, TARGET_FILE_BYTES)
        return get_column_types(stored_df) | widenings

    def _needs_rewrite(self, field: StructField, target_type: DataType) -> bool:
        return needs_rewrite(field.dataType, target_type)

    def _merge(
        self,
        to_compact: list[HistoryPart],
        kept: list[HistoryPart],
        rewrite: Rewrite | None,
        file_bytes: int,
        **layout,
    ) -> None:
        """Compact parts into one. The data is written last, so the compaction commits only once it is complete."""
        _, compaction_count, parts = self._contents()
        compaction_dir = f"merged/{compaction_count + 1:09d}-{uuid4().hex}"
        _, first_batch_ids, last_batch_ids, weights, sizes, _ = zip(*to_compact)
        new_part = HistoryPart(
            f"{compaction_dir}/rows",
            min(first_batch_ids),
            max(last_batch_ids),
            sum(weights),
        )
        write_text(
            self.spark,
            f"{self.root}/{compaction_dir}/parts.json",
            json.dumps([*kept, new_part]),
        )
        self._batches(to_compact).coalesce(1).write.parquet(
            f"{self._folder(new_part)}-batches"
        )
        df = self._scan(map(self._folder, to_compact), like=self._folder(parts[-1]))
        self._store(
            rewrite(df) if rewrite else df,
            self._folder(new_part),
            ceil(sum(sizes) / file_bytes),
            **layout,
        )
        logger.info("Merged %s parts of %s", len(to_compact), self.root)

    def _store(self, df: DataFrame, folder: str, files: int | None = None) -> None:
        if self._cluster_by:
            # Salt with a row hash so a skewed key can span many files. Hashing the partition ID also spreads duplicates.
            hash_columns = [
                quoted(field.name)
                for field in df.schema
                if isinstance(field.dataType, AtomicType)
            ]
            repartition_args = ([files] if files else []) + [
                *self._cluster_by,
                "_origin",
            ]
            partitioned_df = df.withColumn(
                "_origin", xxhash64(spark_partition_id(), *hash_columns)
            ).repartitionByRange(*repartition_args)
            df = partitioned_df.drop("_origin").sortWithinPartitions(*self._cluster_by)
        elif files:
            df = df.repartition(files)
        super()._store(df, folder)

    def _contents(self) -> _HistoryManifest:
        base_dir, compaction_count, parts = self.root, 0, []
        for name in sorted(
            map(_basename, glob_paths(self.spark, f"{self.root}/merged/*")),
            reverse=True,
        ):
            if glob_paths(self.spark, f"{self.root}/merged/{name}/rows/_SUCCESS"):
                base_dir, compaction_count = f"{self.root}/merged/{name}", int(
                    name.partition("-")[0]
                )
                parts = [
                    HistoryPart(*fields)
                    for fields in json.loads(
                        read_text(self.spark, f"{base_dir}/parts.json")
                    )
                ]
                break
        appended_batches = self._finished(base_dir).items()
        appended_parts = (
            HistoryPart(folder.removeprefix(f"{self.root}/"), batch_id, batch_id)
            for batch_id, folder in appended_batches
        )
        return _HistoryManifest(base_dir, compaction_count, [*parts, *appended_parts])

    def _folder(self, part: HistoryPart) -> str:
        return f"{self.root}/{part.folder}"

    def _measured(self, parts: Iterable[HistoryPart]) -> list[HistoryPart]:
        def add_size_stats(part: HistoryPart) -> HistoryPart:
            size, file_count = get_size_and_file_count(self.spark, self._folder(part))
            # Exclude the _SUCCESS marker from the file count.
            return part._replace(
                weight=part.weight or max(size, 1), size=size, files=file_count - 1
            )

        return [add_size_stats(part) if part.size is None else part for part in parts]

    def _holds(self, parts: Iterable[HistoryPart], batch_id: int) -> bool:
        candidate_parts = [
            part for part in parts if part.first <= batch_id <= part.last
        ]
        if not candidate_parts or any(
            batch_id in (part.first, part.last) for part in candidate_parts
        ):
            return bool(candidate_parts)
        return (
            not self._batches(candidate_parts)
            .filter(col(BATCH_COLUMN) == batch_id)
            .isEmpty()
        )

    def _batches(self, parts: Sequence[HistoryPart]) -> DataFrame:
        single_batch_ids = [(part.first,) for part in parts if part.first == part.last]
        ids_df = create_literal_df(self.spark, single_batch_ids, f"{BATCH_COLUMN} long")
        batch_list_paths = [
            f"{self._folder(part)}-batches" for part in parts if part.first < part.last
        ]
        return (
            ids_df.union(
                self.spark.read.schema(ids_df.schema).parquet(*batch_list_paths)
            )
            if batch_list_paths
            else ids_df
        )


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
