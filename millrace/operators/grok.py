"""Extract typed columns from lines of text with Grok patterns.

A pattern is a regular expression matching a whole line, with placeholders ``%{SYNTAX:column}`` or
``%{SYNTAX:column:type}``; a bare ``%{SYNTAX}`` captures nothing. An unmatched line has null in every
extracted column. A failed cast only makes that value null.

Each line is matched once, regardless of how many columns are extracted: the match replaces the line
with its captures delimited by line feeds, which cannot occur in a line, and the result is then split.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    lit,
    regexp_replace,
    split,
    when,
)

from millrace.functions.names import as_column, quoted

# Built-in patterns that a placeholder can reference.
BASE_PATTERNS = {
    "TIMESTAMP_ISO8601": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)",
    "UUID": r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}",
    "INT": r"[+-]?\d+",
    "NUMBER": r"[+-]?\d+(?:\.\d+)?",
    "WORD": r"\w+",
    "URIPATHPARAM": r"/\S*",
    "NOTSPACE": r"\S+",
    "DATA": r"[^\n]*",
}

_PLACEHOLDER = re.compile(r"%\{(\w+)(?::(\w+))?(?::([^}]+))?\}")


def get_capture_types(pattern: str) -> dict[str, str]:
    """Map each column that a pattern captures to its data type."""
    captures = [
        (name, data_type or "string")
        for _, name, data_type in _PLACEHOLDER.findall(pattern)
        if name
    ]
    if len(dict(captures)) < len(captures):
        raise ValueError(f"A column is captured twice in {pattern!r}")
    return dict(captures)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether a line matches a pattern."""
    return as_column(text).rlike(_build_regex(pattern, []))


def grok(
    lines: DataFrame, column: str, pattern: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the columns that a pattern extracts from ``column``. ``types`` overrides the types in the pattern."""
    return grok_by(lines, column, lit("all"), {"all": pattern}, types=types)


def grok_by(
    lines: DataFrame,
    column: str,
    pattern_key: Column | str,
    patterns: Mapping[str, str],
    extract_cols: Iterable[str] | None = None,
    types: Mapping[str, str] | None = None,
    drop_unmatched: bool = False,
) -> DataFrame:
    """Parse lines of mixed formats in one pass, selecting each line's pattern by ``pattern_key``.

    Captures with the same name share an output column. Columns that a line's pattern does not capture are null.
    ``extract_cols`` limits extraction to the required columns.
    """
    text, pattern_key = as_column(column), as_column(pattern_key)
    captures_by_pattern = {
        key: get_capture_types(pattern) for key, pattern in patterns.items()
    }
    column_types = {
        name: data_type
        for captures in captures_by_pattern.values()
        for name, data_type in captures.items()
    }
    capture_names = list(column_types if extract_cols is None else extract_cols)
    column_types.update(types or {})

    def replace_with_captures(key: str) -> Column:
        group_refs = (
            f"${{c{index}}}" if capture in captures_by_pattern[key] else ""
            for index, capture in enumerate(capture_names)
        )
        return when(
            pattern_key == key,
            regexp_replace(
                text,
                _build_regex(patterns[key], capture_names),
                "\n" + "\n".join(group_refs),
            ),
        )

    def extract_capture(index: int, capture: str) -> Column:
        value = expr(f"try_cast(get(_parts, {index + 1}) AS {column_types[capture]})")
        keys_with_capture = [
            key for key in patterns if capture in captures_by_pattern[key]
        ]
        return (
            value
            if len(keys_with_capture) == len(patterns)
            else when(pattern_key.isin(keys_with_capture), value)
        ).alias(capture)

    # An unmatched line is returned unchanged, so it splits into a single part.
    parts = split(
        when(~text.contains("\n"), coalesce(*map(replace_with_captures, patterns))),
        "\n",
    )
    # A generator blocks predicate pushdown. With a projection, each pushed filter would re-run the regex.
    parsed_df = lines.select("*", explode(array(parts)).alias("_parts"))
    if drop_unmatched:
        parsed_df = parsed_df.filter("size(_parts) > 1")
    return parsed_df.select(
        *map(quoted, lines.columns),
        *(extract_capture(*pair) for pair in enumerate(capture_names)),
    )


def _build_regex(pattern: str, capture_names: list[str]) -> str:
    """Build the Java regex for a pattern, with a named group ``c<index>`` for each of ``capture_names``."""

    def expand_placeholder(placeholder: re.Match) -> str:
        syntax, name, _ = placeholder.groups()
        if syntax not in BASE_PATTERNS:
            raise ValueError(
                f"Unknown shape {syntax}; choose from {list(BASE_PATTERNS)}"
            )
        return (
            f"(?<c{capture_names.index(name)}>{BASE_PATTERNS[syntax]})"
            if name in capture_names
            else f"(?:{BASE_PATTERNS[syntax]})"
        )

    return rf"\A(?:{_PLACEHOLDER.sub(expand_placeholder, pattern)})\z"
