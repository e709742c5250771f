"""Masking, matching and strict reading of text."""

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_replace,
    repeat,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
)

from millrace.functions.names import as_column
from millrace.functions.times import parse_date


def mask(value: Column | str) -> Column:
    """The value as text, with a star for every code point except line feed. Null stays null."""
    text = as_column(value).cast("string")
    one_line = repeat(lit("*"), length(text))
    return when(text.contains("\n"), regexp_replace(text, r"[^\n]", "*")).otherwise(
        one_line
    )


def ascii_lower(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else."""
    return translate(as_column(text), ascii_uppercase, ascii_lowercase)


def matches_glob(name: Column | str, glob: str) -> Column:
    """Whether the whole name matches a pattern with the wildcards ``*`` and ``?``. Case counts."""
    name = as_column(name)
    like = re.sub(r"[\\%_]", r"\\\g<0>", glob).replace("*", "%").replace("?", "_")
    # The prefix test is implied, but unlike the pattern it reaches Parquet's row-group statistics.
    return name.startswith(re.split(r"[*?]", glob)[0]) & name.like(like)


def strict_cast(text: Column | str, data_type: DataType) -> Column:
    """Read text as a type, or give null.

    This is stricter than a cast, which would take ``yes`` for a boolean and ``1e3`` or ``NaN`` for
    an amount. Outer spaces are ignored, except that text read as text keeps them.
    """
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    bare = trim(text)
    if isinstance(data_type, DateType):
        return parse_date(bare)
    value = bare.try_cast(data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return when(bare.rlike(r"\A(?i:true|false)\z"), value)
    if isinstance(data_type, IntegralType):
        return when(bare.rlike(r"\A-?\d+\z"), value)
    if isinstance(data_type, FractionalType):
        return when(bare.rlike(r"\A-?\d+(?:\.\d+)?\z"), value)
    return value
