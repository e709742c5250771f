"""Path utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, glob: str) -> list[str]:
    """Return the files and directories matching a Hadoop glob, or an empty list if there are none."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, glob)
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Fetch all paths as one string, because each Py4J call costs a round trip to the JVM.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    return get_size_and_file_count(spark, path)[0]


def get_size_and_file_count(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the file count of a directory tree."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, percent-encoded URI that Spark resolves a path to."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()
