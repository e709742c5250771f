"""Read CSV, JSON and Parquet files from the landing zone."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    lit,
    lower,
    raise_error,
    rtrim,
    size,
    timestamp_add,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from millrace.frames import as_schema, create_empty_df
from millrace.functions.times import EPOCH, timestamp_literal
from millrace.operators.columns import require_columns
from millrace.operators.csv_text import with_declared_types
from millrace.operators.skew import salted_join
from millrace.sources.csv_records import CsvFiles, read_csv_files
from millrace.storage.formats import FORMATS
from millrace.storage.paths import glob_paths


def file_name() -> Column:
    """Return the base name of each row's source file."""
    # Spark percent-encodes the name but leaves plus signs unescaped.
    return expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


def file_modified() -> Column:
    """Return the UTC modification time of each row's source file."""
    micros = unix_micros("_metadata.file_modification_time")
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read ``csv``, ``jsonl`` or ``parquet`` files, inferring the schema in an extra pass if none is given.

    The CSV reader supports multiline fields and both LF and CRLF line endings, and splits large files across
    tasks. This takes two passes; pass ``multiLine=False`` to skip one if no field contains a line break.
    Any option other than ``multiLine`` and ``inferSchema`` falls back to Spark's built-in reader.
    """
    format_spec = FORMATS[file_format]
    overrides = {name: value for name, value in options.items() if value is not None}
    options = {**format_spec.read_options, "inferSchema": schema is None, **overrides}
    is_multiline_csv = (
        file_format == "csv" and str(options["multiLine"]).lower() == "true"
    )
    if not is_multiline_csv or overrides.keys() - {"multiLine", "inferSchema"}:
        return spark.read.load(path, format_spec.source, schema, **options)
    # Use Spark's reader for the schema only: it supports one line ending and would keep or rewrite the other.
    resolved_schema = spark.read.load(
        path, "csv", schema, **options, lineSep="\n", ignoreTrailingWhiteSpace=True
    ).schema
    return _apply_schema_by_position(read_csv_files(spark, path), resolved_schema)


def read_bytes(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Recursively read matching files as ``path``, ``length`` and ``content``. Only ``content`` opens the file."""
    return spark.read.load(
        folder, format="binaryFile", pathGlobFilter=glob, recursiveFileLookup=True
    )


def read_report(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    required_columns: Iterable[str] = (),
) -> DataFrame:
    """Read a CSV report export as strings, mapping its header labels to column names."""
    report_df = read_files(spark, path, "csv", inferSchema=False)
    report_df = report_df.toDF(
        *(column_mapping.get(label, label) for label in report_df.columns)
    )
    require_columns(report_df, required_columns)
    return report_df


def read_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved API responses as one ``payload`` per file, with the modification time as ``fetched_at``."""
    responses_df = spark.read.text(folder, wholetext=True)
    return responses_df.select(
        file_modified().alias("fetched_at"), col("value").alias("payload")
    )


def list_completed_months(run_date: date) -> list[str]:
    """Return the completed months of the run date's year as ``yyyy-MM``. The list is empty in January."""
    return [f"{run_date.year:04d}-{month:02d}" for month in range(1, run_date.month)]


def read_monthly_files(
    spark: SparkSession, folder: str, months: Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read the existing Parquet partitions ``<folder>/file_month=<month>`` without listing other months."""
    schema = StructType([*as_schema(schema), StructField("file_month", StringType())])
    paths = [
        path
        for month in months
        for path in glob_paths(spark, f"{folder}/file_month={month}")
    ]
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def _apply_schema_by_position(csv: CsvFiles, schema: StructType) -> DataFrame:
    """Map CSV fields to ``schema`` by position. Every header must list the non-partition columns in order."""
    partition_columns = csv.files.schema["folders"].dataType.names
    names = [name for name in schema.names if name not in partition_columns]
    header = transform("header", lambda name: lower(rtrim(name)))
    if mismatched_file := csv.files.filter(
        header != lit([name.lower() for name in names])
    ).first():
        raise ValueError(
            f"The header of {mismatched_file.path} is {mismatched_file.header}, and not {names}"
        )
    field_count_error = raise_error(
        format_string(
            f"Line %d of %s lacks or exceeds {len(names)} fields", "start_line", "path"
        )
    )
    records_df = salted_join(csv.records, csv.files.drop("header"), ["file"])
    records_df = records_df.withColumn(
        "fields",
        when(size("fields") == len(names), col("fields")).otherwise(field_count_error),
    )
    raw_columns = {name: col("fields")[index] for index, name in enumerate(names)}
    columns = (
        raw_columns.get(name, col("folders")[name].cast("string")).alias(name)
        for name in schema.names
    )
    return with_declared_types(
        records_df.select(*columns), {field.name: field.dataType for field in schema}
    )
