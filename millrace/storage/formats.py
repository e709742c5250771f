"""File formats and the reader and writer options needed for a lossless round trip.

Spark's defaults silently lose data: they truncate timestamps to milliseconds, trim whitespace, omit
null JSON fields, split CSV records at quoted line breaks and read ``""`` as null.
"""

from typing import NamedTuple
from uuid import uuid4


class FileFormat(NamedTuple):
    """A Spark data source with its read and write options."""

    source: str
    read_options: dict[str, str]
    write_options: dict[str, str]


_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {"header": "true", "escape": '"'}

FORMATS = {
    "csv": FileFormat(
        "csv",
        read_options={
            **_CSV_DIALECT,
            "multiLine": "true",
            "mode": "FAILFAST",
            # Fail on a header mismatch instead of mapping columns by position.
            "enforceSchema": "false",
            # Use a null marker that appears in no file, so only unquoted empty fields are read as null.
            "nullValue": uuid4().hex,
        },
        write_options={
            **_CSV_DIALECT,
            **_TIMESTAMP_OPTIONS,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    ),
    "jsonl": FileFormat(
        "json",
        read_options={"mode": "FAILFAST"},
        write_options={**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    ),
    "parquet": FileFormat("parquet", read_options={}, write_options={}),
}
