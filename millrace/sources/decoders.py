"""Read formats that Spark does not support natively, using a Python data source that decodes each file.

Files are bin-packed into tasks by size. Rows are emitted in Arrow batches as they are decoded, so a
file's rows need not all fit in memory. With a streaming decoder, the same holds for its raw bytes.
"""

import csv
import io
import json
import re
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import islice
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.frames import as_schema
from millrace.sources.filesystems import locate
from millrace.storage.paths import get_qualified_uri

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS, BUFFER_BYTES = 10_000, 1 << 16
# Target input size per task, and the estimated cost in bytes of opening a file.
TASK_BYTES, OPENING_BYTES = 1 << 27, 1 << 16

_METADATA_SCHEMA = "file_name string, row_no bigint, failure string"


@dataclass(frozen=True)
class Decoder:
    """A decoder for files matching ``glob``. ``decode`` yields rows that map ``schema`` field names to values.

    ``decode`` receives the file's bytes, or the open file if ``streams`` is true. It may be called twice per file.
    """

    glob: str
    decode: (
        Callable[[bytes], Iterable[Mapping]] | Callable[[BinaryIO], Iterable[Mapping]]
    )
    schema: StructType | str
    streams: bool = False


def decode_files(spark: SparkSession, input_dir: str, decoder: Decoder) -> DataFrame:
    """Decode matching files into rows prefixed with ``file_name``, a 1-based ``row_no`` and a null ``failure``.

    If the decoder raises or returns a value of the wrong type, the file yields a single row with ``failure`` set.
    An I/O error fails the task instead, so that Spark retries it. As in Spark's built-in readers,
    files and directories whose names start with ``.`` or ``_`` are ignored.
    """
    output_schema = StructType(
        [*as_schema(_METADATA_SCHEMA), *as_schema(decoder.schema)]
    )
    parallelism = spark.sparkContext.defaultParallelism
    reader = _DecodingReader(
        get_qualified_uri(spark, input_dir),
        decoder,
        to_arrow_schema(output_schema),
        parallelism,
    )
    source_name = f"decoded_{uuid4().hex}"

    class DecodedFiles(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return output_schema

        def reader(self, schema: StructType) -> DataSourceReader:
            return reader

    spark.dataSource.register(DecodedFiles)
    return spark.read.format(source_name).load()


class _ErrorTrackingFile(io.RawIOBase):
    """File wrapper that tracks read failures to distinguish retryable I/O errors from decoding errors."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.has_failed = source, False

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self.source.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self.source.readinto(buffer)
        except OSError:
            self.has_failed = True
            raise

    def close(self) -> None:
        self.source.close()
        super().close()


@dataclass
class _DecodingReader(DataSourceReader):
    folder: str
    decoder: Decoder
    columns: pa.Schema
    cores: int

    def partitions(self) -> list[InputPartition]:
        file_system, root = locate(self.folder)
        entries = file_system.get_file_info(FileSelector(root, recursive=True))
        visible_files = (
            file
            for file in entries
            if file.is_file and not re.search("/[._]", file.path.removeprefix(root))
        )
        matching_files = (
            file
            for file in visible_files
            if fnmatchcase(file.base_name, self.decoder.glob)
        )
        costs = {file.path: file.size + OPENING_BYTES for file in matching_files}
        target_bytes = min(TASK_BYTES, sum(costs.values()) / self.cores)
        file_groups, current_bytes = [[]], 0
        for path in sorted(costs, key=costs.get, reverse=True):
            if current_bytes >= target_bytes:
                file_groups.append([])
                current_bytes = 0
            file_groups[-1].append(path)
            current_bytes += costs[path]
        return list(map(InputPartition, file_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = locate(self.folder)
        for path in partition.value:
            name = path.rpartition("/")[2]
            # Emitted rows cannot be retracted, so check that the entire file decodes before yielding any.
            with _ErrorTrackingFile(file_system.open_input_file(path)) as file:
                try:
                    last_batches = deque(self._batches(name, file), maxlen=2)
                except Exception as error:
                    if file.has_failed:
                        raise
                    failure = {
                        "file_name": name,
                        "failure": f"{type(error).__name__}: {error}",
                    }
                    last_batches = [pa.RecordBatch.from_pylist([failure], self.columns)]
            if len(last_batches) < 2:
                yield from last_batches
                continue
            with _ErrorTrackingFile(file_system.open_input_file(path)) as file:
                yield from self._batches(name, file)

    def _batches(self, name: str, file: _ErrorTrackingFile) -> Iterator[pa.RecordBatch]:
        buffered = io.BufferedReader(file, BUFFER_BYTES)
        decoded = self.decoder.decode(
            buffered if self.decoder.streams else buffered.read(file.source.size())
        )
        rows = (
            {**row, "file_name": name, "row_no": row_no}
            for row_no, row in enumerate(decoded, 1)
        )
        while batch_rows := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_rows, self.columns)


def csv_decoder(glob: str, schema: StructType | str) -> Decoder:
    """Build a UTF-8 CSV decoder that matches columns by header. Missing, empty or unparseable fields are null."""
    field_types = {
        field.name: field.dataType.simpleString() for field in as_schema(schema)
    }

    def decode(file: BinaryIO) -> Iterator[dict]:
        csv.field_size_limit(sys.maxsize)
        records = filter(
            None, csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline=""))
        )
        header = next(records, [])
        for record in records:
            yield {
                name: _parse_value(text, field_types[name])
                for name, text in zip(header, record)
                if text and name in field_types
            }

    return Decoder(glob, decode, schema, streams=True)


def parallel_arrays_decoder(glob: str, schema: StructType | str, under: str) -> Decoder:
    """Build a decoder for JSON with one array per column at the key ``under``. The first column sets the row count."""
    first_column, *other_columns = as_schema(schema).names

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode(content: bytes) -> Iterator[dict]:
        arrays = json.loads(content, parse_constant=reject_constant)[under]
        if not isinstance(arrays[first_column], list):
            raise ValueError(f"{under}.{first_column} is not an array")
        columns = {
            name: arrays[name]
            for name in (first_column, *other_columns)
            if isinstance(arrays.get(name), list)
        }
        for i in range(len(arrays[first_column])):
            yield {
                name: values[i] for name, values in columns.items() if i < len(values)
            }

    return Decoder(glob, decode, schema)


def _parse_value(text: str, data_type: str) -> object:
    trimmed = text.strip(" ")
    if data_type == "boolean":
        return {"true": True, "false": False}.get(trimmed.lower())
    if data_type == "bigint":
        int_match = re.fullmatch("(-?)0*([0-9]{1,19})", trimmed)
        return (
            number
            if int_match
            and -(2**63) <= (number := int(int_match[1] + int_match[2])) < 2**63
            else None
        )
    if data_type == "double":
        return float(trimmed) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trimmed) else None
    return text
