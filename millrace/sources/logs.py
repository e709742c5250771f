"""Read directories of rotated log files line by line, in batch or streaming mode.

A feed is a named set of files matching one glob. All feeds share a single listing and scan, and
a feed with no files produces no rows. Files are pruned before any are opened.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    row_number,
    timestamp_micros,
    when,
)

from millrace.functions.text import matches_glob
from millrace.functions.times import since_epoch
from millrace.operators.skew import salted_join
from millrace.sources.files import file_name, read_bytes

# By default, a stream skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"
# Columns that identify a file even after log rotation renames it.
FILE_IDENTITY = ["stem", "modified", "length", "twin_no"]


def assign_feeds(lines_df: DataFrame, feeds: Mapping[str, str]) -> DataFrame:
    """Keep lines whose ``file_name`` matches a feed's glob, and set ``feed`` to the first match."""
    conditions = {feed: matches_glob("file_name", glob) for feed, glob in feeds.items()}
    *other_feeds, last_feed = conditions
    feed = coalesce(
        *(when(conditions[name], name) for name in other_feeds), lit(last_feed)
    )
    return lines_df.filter(reduce(or_, conditions.values())).withColumn("feed", feed)


def read_log_lines(
    spark: SparkSession,
    folder: str,
    feeds: Mapping[str, str],
    modified_after: datetime | None = None,
) -> DataFrame:
    """Return ``feed``, ``file_name`` and ``message`` for each line of the files modified after a UTC time."""
    return _lines(spark.read, folder, feeds, modified_after)


def stream_log_lines(
    spark: SparkSession,
    folder: str,
    feeds: Mapping[str, str],
    modified_after: datetime | None = None,
) -> DataFrame:
    """Stream the same rows as ``read_log_lines``, processing each file once no matter how late it arrives.

    Files are tracked by path, so they must be complete on arrival and must not be renamed. See
    ``list_rotated_files`` for renamed files and ``growing_files`` for files still being appended to.
    """
    return _lines(
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE),
        folder,
        feeds,
        modified_after,
    )


def list_log_files(
    spark: SparkSession,
    folder: str,
    feeds: Mapping[str, str],
    modified_after: datetime | None = None,
) -> DataFrame:
    """List ``feed``, ``file_name`` and ``path`` of non-empty files modified after a UTC time, without opening them."""
    files_df = _filter_modified_after(
        read_bytes(spark, folder, _build_feed_glob(feeds)), modified_after
    )
    projected_df = files_df.select(
        file_name().alias("file_name"), col("_metadata.file_path").alias("path")
    )
    return assign_feeds(projected_df, feeds).select("feed", "file_name", "path")


def list_rotated_files(
    spark: SparkSession,
    folder: str,
    feeds: Mapping[str, str],
    modified_after: datetime | None = None,
) -> DataFrame:
    """List each file's current ``path`` and ``FILE_IDENTITY`` columns without opening it.

    ``stem`` is the path without its last suffix. ``twin_no`` breaks ties between files with the same stem,
    modification time and length. It is assigned in descending suffix order, which rotation preserves.
    """
    files_df = _filter_modified_after(
        read_bytes(spark, folder, _build_feed_glob(feeds)), modified_after
    ).selectExpr(
        "_metadata.file_path AS path",
        r"regexp_replace(_metadata.file_path, '\\.[^./]*$', '') AS stem",
        "unix_micros(_metadata.file_modification_time) AS modified",
        "length",
    )
    tiebreak_window = Window.partitionBy("stem", "modified", "length").orderBy(
        length("path").desc(), desc("path")
    )
    return files_df.withColumn("twin_no", row_number().over(tiebreak_window))


def read_listed_files(
    folder: str, feeds: Mapping[str, str], files_df: DataFrame
) -> DataFrame:
    """Read the log lines of a subset of ``list_rotated_files``, adding the ``FILE_IDENTITY`` columns.

    Files older than the oldest listed file are not opened.
    """
    (min_modified,) = files_df.agg(F.min("modified")).first()
    lines_df = files_df.sparkSession.read.text(
        folder, pathGlobFilter=_build_feed_glob(feeds), recursiveFileLookup=True
    )
    recent_df = lines_df.filter(
        col("_metadata.file_modification_time")
        >= timestamp_micros(lit(min_modified).cast("bigint"))
    )
    projected_df = recent_df.select(
        col("_metadata.file_path").alias("path"), *_get_log_line_columns()
    )
    joined_df = salted_join(projected_df, files_df, ["path"])
    return assign_feeds(joined_df, feeds).select(
        "feed", "file_name", "message", *FILE_IDENTITY
    )


def _lines(
    reader, folder: str, feeds: Mapping[str, str], modified_after: datetime | None
) -> DataFrame:
    lines_df = reader.text(
        folder, pathGlobFilter=_build_feed_glob(feeds), recursiveFileLookup=True
    )
    projected_df = _filter_modified_after(lines_df, modified_after).select(
        *_get_log_line_columns()
    )
    return assign_feeds(projected_df, feeds).select("feed", "file_name", "message")


def _build_feed_glob(feeds: Mapping[str, str]) -> str:
    return "{" + ",".join(feeds.values()) + "}"


def _get_log_line_columns() -> list[Column]:
    return [file_name().alias("file_name"), col("value").alias("message")]


def _filter_modified_after(df: DataFrame, modified_after: datetime | None) -> DataFrame:
    if modified_after is None:
        return df
    return df.filter(
        col("_metadata.file_modification_time")
        > timestamp_micros(lit(since_epoch(modified_after)))
    )
