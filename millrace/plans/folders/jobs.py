"""Jobs that ingest landed files into tables and compact stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.frames import as_schema, create_literal_df
from millrace.functions.names import quoted
from millrace.operators.columns import union_by_name
from millrace.operators.csv_text import with_declared_types, with_inferred_types
from millrace.plans.leads.jobs import VISITOR_SCHEMA
from millrace.plans.trips.weather import MEASURES
from millrace.sources.csv_records import read_csv_files
from millrace.sources.decoders import (
    Decoder,
    csv_decoder,
    decode_files,
    parallel_arrays_decoder,
)
from millrace.storage.scratch import materialize
from millrace.storage.tables import TARGET_FILE_BYTES, HistoryTable, VersionedTable

REJECTED_TABLE = "rejected"


def load_csv_folder(
    spark: SparkSession,
    *,
    csv_dir: str,
    tables_dir: str,
    name: str,
    glob: str = "*.csv",
) -> DataFrame:
    """Load a folder of CSV files into a new table version and return it.

    Each file is read using its own header, and the table has the union of all columns in order of first appearance.
    A column is inferred as boolean, bigint or double if all its values parse as that type, and as string
    otherwise. Empty strings become null. Files can be of any size.
    """
    csv_files = read_csv_files(
        spark, csv_dir, pathGlobFilter=glob, recursiveFileLookup=True
    )
    if not (column_names := csv_files.names()):
        raise ValueError(
            f"No file {glob} in {csv_dir} has a header to take columns from"
        )
    raw_df = csv_files.texts(column_names)
    raw_df = raw_df.selectExpr(
        *(f"nullif({name}, '') AS {name}" for name in map(quoted, raw_df.columns))
    )
    return VersionedTable(spark, tables_dir, name).publish(with_inferred_types(raw_df))


def load_csv_file(
    spark: SparkSession,
    *,
    csv_path: str,
    tables_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Load one CSV file of any size into a new table version and return it. File splits are read in parallel.

    Each row starts with its ``record_no`` and its physical ``start_line`` in the file, both 1-based. The header
    must contain every column of ``schema``, in any order. Without a schema, types are inferred as in
    ``load_csv_folder``. Empty fields become null, except that quoted ones in string columns stay empty strings.
    """
    csv_file = read_csv_files(spark, csv_path)
    position_cols = ["record_no", "start_line"]
    header = csv_file.names()
    column_names = header if schema is None else as_schema(schema).names
    if not column_names or set(column_names) - set(header):
        raise ValueError(
            f"The header of {csv_path} is {header}, and must name {column_names or 'a column'}"
        )
    raw_df = csv_file.texts(column_names, kept=position_cols)
    if schema is None:
        return VersionedTable(spark, tables_dir, name).publish(
            with_inferred_types(raw_df)
        )
    types = {
        column: field.dataType
        for column, field in zip(
            raw_df.columns[len(position_cols) :], as_schema(schema)
        )
    }
    return VersionedTable(spark, tables_dir, name).publish(
        with_declared_types(raw_df, types)
    )


def stage_landed_files(
    spark: SparkSession,
    *,
    folder: str,
    tables_dir: str,
    decoders: Mapping[str, Decoder] | None = None,
) -> DataFrame:
    """Publish one table per entry in ``decoders``, and record failed files and their errors in ``rejected``.

    The default decoders handle visitor sheets and weather API responses. Returns the union of all tables,
    with a ``table_name`` column identifying each row's table.
    """
    decoders = decoders or _build_default_decoders()
    if REJECTED_TABLE in decoders:
        raise ValueError(
            f"The name {REJECTED_TABLE} is that of the table of failed files"
        )
    decoded_dfs = {
        name: materialize(decode_files(spark, folder, decoder))
        for name, decoder in decoders.items()
    }
    tables = {
        name: df.filter("failure IS NULL").drop("failure")
        for name, df in decoded_dfs.items()
    }
    tables[REJECTED_TABLE] = union_by_name(
        *(df.select("file_name", "failure").dropna() for df in decoded_dfs.values())
    )
    published_dfs = {
        name: VersionedTable(spark, tables_dir, name).publish(df)
        for name, df in tables.items()
    }
    return union_by_name(
        *(
            df.select(lit(name).alias("table_name"), "*")
            for name, df in published_dfs.items()
        )
    ).drop("failure")


def append_history_batch(
    spark: SparkSession,
    *,
    rows: DataFrame,
    batch: int,
    tables_dir: str,
    name: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append a numbered batch to a history table, run size-tiered compaction, and return all rows.

    The number of times a row is rewritten is logarithmic in the number of batches, and files of at least
    half ``file_bytes`` are never rewritten. Appends are idempotent: a redelivered batch adds no rows.
    """
    history = HistoryTable(spark, tables_dir, name)
    history.append(rows, batch)
    history.merge_tiers(file_bytes=file_bytes)
    return history.read()


def list_history_parts(spark: SparkSession, *, tables_dir: str, name: str) -> DataFrame:
    """List a history table's active folders with their batch ranges and sizes. Retention must not delete these."""
    parts = [
        (*part[:3], part.size, part.files)
        for part in HistoryTable(spark, tables_dir, name).parts()
    ]
    return create_literal_df(
        spark,
        parts,
        "folder string, first_batch long, last_batch long, bytes long, files long",
    )


def compact_history(
    spark: SparkSession,
    *,
    tables_dir: str,
    name: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a history table's small files into files of about ``file_bytes``, and return its unchanged rows.

    Files of at least half that size are not rewritten. Appends remain idempotent after compaction.
    An interrupted compaction leaves the table unchanged.
    """
    history = HistoryTable(spark, tables_dir, name)
    if history.last_batch() is None:
        raise LookupError(f"There is no history {name} in {tables_dir}")
    history.compact(file_bytes)
    return history.read()


def _build_default_decoders() -> dict[str, Decoder]:
    daily_schema = ", ".join(
        ["time string", *(f"{measure} double" for measure in MEASURES)]
    )
    return {
        "visitors": csv_decoder("sheet_*.csv", VISITOR_SCHEMA),
        "weather": parallel_arrays_decoder(
            "weather_*.json", daily_schema, under="daily"
        ),
    }
