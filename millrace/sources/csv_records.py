"""Read CSV files of any size in parallel, including those with multiline quoted fields.

Spark can split a file at any line feed, but a task cannot tell whether its first line is inside a
quoted field, since that depends on all preceding quotes. The files are therefore scanned twice:

1. For each split and both possible initial quote states, compute the final state and count the record starts.
2. Run a prefix scan over these summaries, one row per split, to resolve each split's actual initial state
   and its line and record offsets.
3. Assemble each split's lines into numbered records. Only records spanning a split or batch boundary are shuffled.

Records end in LF or CRLF, which may be mixed. Blank lines and a byte-order mark are skipped. A field is
quoted only if its first character is a quote. No single value held in memory is larger than one record.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    first,
    format_string,
    get,
    isnull,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.names import quoted, deduplicate_column_names
from millrace.operators.csv_text import parse_record_fields
from millrace.operators.skew import salted_join
from millrace.storage.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Broadcast summaries for up to this many splits (about 100 TB of input). Above that, fall back to a shuffle join.
BROADCAST_SPLITS = 1_000_000

_QUOTED_CONTENT_REGEX = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_REGEX = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_REGEX}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_REGEX}\z'
)
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SPLIT_OFFSET_COLUMNS = ["file", "entered_open", "lines_before", "records_before"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class CsvFiles:
    """File metadata (``path``, ``header``, ``folders``) and records (``record_no``, ``start_line``, ``fields``).

    Both share the numeric join key ``file``. ``folders`` is a struct of partition values, such as ``year=2025``.
    An unquoted empty field is null, while a quoted one is an empty string.
    """

    files: DataFrame
    records: DataFrame

    def names(self) -> list[str]:
        """Return the distinct column names across all headers, in order of first appearance."""
        positions = self.files.select(
            "path", posexplode("header").alias("place", "name")
        )
        first_occurrences = (
            positions.groupBy("name")
            .agg(F.min(struct("path", "place")).alias("first"))
            .collect()
        )
        return [
            row.name for row in sorted(first_occurrences, key=lambda row: row.first)
        ]

    def texts(self, names: Sequence[str], kept: Sequence[str] = ()) -> DataFrame:
        """Select the ``kept`` columns, then one string column per name, matched exactly against each file's header."""
        header_positions = array(*(array_position("header", name) for name in names))
        positions_by_file = self.files.select("file", header_positions.alias("places"))
        text_columns = (
            get("fields", col("places")[i].cast("int") - 1) for i in range(len(names))
        )
        return (
            salted_join(self.records, positions_by_file, ["file"])
            .select(*kept, *text_columns)
            .toDF(*deduplicate_column_names([*kept, *names]))
        )


def read_csv_files(spark: SparkSession, path: str, **options) -> CsvFiles:
    """Parse the UTF-8 CSV files at ``path`` into records. ``options`` are Spark's generic file source options.

    Fails if a file ends inside a quoted field or is modified while being read.
    """
    scan = spark.read.text(path, lineSep="\n", **options)
    line = col("value")
    has_quotes = col("value").contains('"')
    line_metadata = [
        expr("xxhash64(_metadata) AS split"),
        (has_quotes & line.rlike(_UNCLOSED_QUOTE_REGEX)).alias("opens"),
        (~has_quotes | concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_REGEX)).alias(
            "stays_open"
        ),
        line.isin("", "\r").alias("is_blank"),
    ]
    partition_values = struct(*map(quoted, scan.columns[1:]), lit(0).alias("_")).alias(
        "folders"
    )
    with _pin_split_size(spark):
        splits = _compute_split_offsets(
            scan.select(
                *line_metadata,
                "_metadata.file_path",
                "_metadata.file_block_start",
                partition_values,
            )
        )
        lines = _join_split_offsets(
            scan.select(*line_metadata, line.cast("binary").alias("line")),
            splits.select("split", *_SPLIT_OFFSET_COLUMNS),
        )
        assembled = lines.mapInArrow(
            _assemble_records,
            "file long, record_no long, start_line long, text binary, whole boolean",
        )
        parsed_columns = {
            "fields": when(col("whole"), _fields(col("text"))),
            "text": expr("IF(whole, NULL, text)"),
        }
        fragments = materialize(assembled.withColumns(parsed_columns))

    sorted_texts = sort_array(collect_list(struct("start_line", "text")))["text"].cast(
        "array<string>"
    )
    merged = fragments.filter("NOT whole").groupBy("file", "record_no")
    merged = merged.agg(
        F.min("start_line").alias("start_line"),
        array_join(sorted_texts, "\n").alias("text"),
    )
    merged = materialize(merged.withColumn("fields", _fields(col("text"))).drop("text"))
    records = fragments.filter("whole").select(*merged.columns).union(merged)
    headers = records.filter("record_no = 0").selectExpr(
        "file", "transform(fields, name -> nvl(name, '')) AS header"
    )
    files = splits.filter("file_block_start = 0").selectExpr(
        "file", "file_path AS path", "folders"
    )
    return CsvFiles(
        materialize(files.join(headers, "file")), records.filter("record_no > 0")
    )


@contextmanager
def _pin_split_size(spark: SparkSession) -> Iterator[None]:
    """Keep splits identical across both scans, even if an executor is lost. Spark sizes splits by core count."""
    is_unset = spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None
    if is_unset:
        parallelism = (
            spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
            or spark.sparkContext.defaultParallelism
        )
        spark.conf.set(_MIN_PARTITIONS_SETTING, parallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MIN_PARTITIONS_SETTING)


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's ``file`` ID, initial quote state (``entered_open``), and line and record offsets."""
    metadata_ddl = (
        lines.drop("opens", "stays_open", "is_blank").schema.toNullable().toDDL()
    )
    summaries = lines.mapInArrow(
        _summarize_splits,
        f"{metadata_ddl}, lines long, ends_open array<boolean>, records array<long>",
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A split preserves, toggles or resets the quote state, so the last reset and the toggle parity determine it.
    toggle_parity = (
        count_if(expr("ends_open[0] AND NOT ends_open[1]")).over(file_window) % 2 == 1
    )
    last_reset = last(
        expr("IF(ends_open[0] = ends_open[1], ends_open[0] != turned, NULL)"), True
    ).over(file_window)
    ends_in_quotes = coalesce(last_reset, lit(False)) != col("turned")
    states = summaries.withColumn("turned", toggle_parity).withColumn(
        "left_open", ends_in_quotes
    )
    unclosed_quote_error = raise_error(
        format_string("%s ends inside a quoted field", "file_path")
    )
    eof_check = when(
        col("left_open") & isnull(lead("split").over(file_window)), unclosed_quote_error
    )
    states = states.withColumn(
        "entered_open",
        eof_check.otherwise(lag("left_open", 1, False).over(file_window)),
    )
    offset_columns = {
        "file": first("split").over(file_window),
        "lines_before": zeroifnull(F.sum("lines").over(preceding_window)),
        "records_before": zeroifnull(
            F.sum(expr("records[int(entered_open)]")).over(preceding_window)
        ),
    }
    return materialize(states.withColumns(offset_columns))


def _join_split_offsets(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join lines to their split's offsets, keeping each split's lines contiguous and in order."""
    if offsets.count() <= BROADCAST_SPLITS:
        return lines.join(broadcast(offsets), "split", "left")
    numbered = lines.withColumn("place", monotonically_increasing_id()).join(
        offsets, "split", "left"
    )
    return numbered.repartition("split").sortWithinPartitions("split", "place")


def _fields(text: Column) -> Column:
    text = text.cast("string")
    return parse_record_fields(
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    )


def _group_by_split(batches: Batches) -> Iterator[Batches]:
    def slice_by_split() -> Batches:
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            for start, stop in pairwise(
                [
                    0,
                    *(1 + np.flatnonzero(split_ids[1:] != split_ids[:-1])),
                    len(split_ids),
                ]
            ):
                yield batch.slice(start, stop - start)

    return (
        split_batches
        for _, split_batches in groupby(
            slice_by_split(), lambda batch: batch["split"][0].as_py()
        )
    )


def _scan_quote_state(
    lines: pa.RecordBatch, starts_in_quotes: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state before each line and after the last, and a mask of the lines that start a record."""
    opens, stays_open, is_blank = (
        lines[name].to_numpy(False) for name in ("opens", "stays_open", "is_blank")
    )
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    last_reset_index = np.maximum.accumulate(
        np.arange(len(toggle_parity)) * np.append(True, opens == stays_open)
    )
    in_quotes = (np.append(starts_in_quotes, opens) ^ toggle_parity)[
        last_reset_index
    ] ^ toggle_parity
    return in_quotes, ~in_quotes[:-1] & ~is_blank


def _summarize_splits(batches: Batches) -> Batches:
    for split_batches in _group_by_split(batches):
        line_count = 0
        ends_in_quotes = [False, True]
        record_counts = [0, 0]
        for batch in split_batches:
            line_count += len(batch)
            for state in range(2):
                in_quotes, is_record_start = _scan_quote_state(
                    batch, ends_in_quotes[state]
                )
                ends_in_quotes[state], record_counts[state] = bool(
                    in_quotes[-1]
                ), record_counts[state] + int(is_record_start.sum())
        summary = batch.drop_columns(["opens", "stays_open", "is_blank"]).take([0])
        for name, value in {
            "lines": line_count,
            "ends_open": ends_in_quotes,
            "records": record_counts,
        }.items():
            summary = summary.append_column(name, pa.array([value]))
        yield summary


def _assemble_records(batches: Batches) -> Batches:
    """Emit one row per record, or per fragment if the record spans batches. The header is record 0."""
    for split_batches in _group_by_split(batches):
        state = None
        for batch in split_batches:
            file_id, starts_in_quotes, line_offset, record_offset = (
                state
                or batch.select(_SPLIT_OFFSET_COLUMNS)
                .slice(0, 1)
                .to_pylist()[0]
                .values()
            )
            if file_id is None:
                raise RuntimeError("A CSV file changed while it was read")
            in_quotes, is_record_start = _scan_quote_state(batch, starts_in_quotes)
            state = (
                file_id,
                in_quotes[-1],
                line_offset + len(batch),
                record_offset + is_record_start.sum(),
            )
            line_indices = np.flatnonzero(is_record_start | in_quotes[:-1])
            record_numbers, first_indices = np.unique(
                (record_offset + np.cumsum(is_record_start) - 1)[line_indices],
                return_index=True,
            )
            boundaries = np.append(first_indices, len(line_indices)).astype(np.int32)
            text = pc.binary_join(
                pa.ListArray.from_arrays(boundaries, batch["line"].take(line_indices)),
                pa.scalar(b"\n"),
            )
            is_complete = (
                is_record_start[line_indices[first_indices]]
                & ~in_quotes[line_indices[boundaries[1:] - 1] + 1]
            )
            position_columns = {
                "file": np.full(len(text), file_id),
                "record_no": record_numbers,
                "start_line": line_offset + line_indices[first_indices] + 1,
            }
            yield pa.record_batch(
                {**position_columns, "text": text, "whole": is_complete}
            )
