"""Cluster unrecognized log lines into templates and suggest a Grok pattern for each.

Lines are tokenized on whitespace, treating ``key=value`` pairs and quoted strings as single tokens.
They are then grouped by a signature (``outline``) made of their spacing, keys and first plain word.
Within a group, a constant plain word becomes a literal. Every other token becomes a capture using
the most specific base pattern that fits all its values, so a pattern matches every line in its group.

No pairwise comparison of lines is needed. Each step is an aggregation whose output per template
is no larger than one of its lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    when,
)

from millrace.functions.names import as_column
from millrace.operators.grok import BASE_PATTERNS

# Capture groups: leading whitespace, key (including the equals sign), and value.
_TOKEN_REGEX = r'(\s*+)((?:[A-Za-z_]\w*+=)?+)("[^"]*+"(?!\S)|\S*+)'
_PLAIN_WORD_REGEX = r"(?<!\S)[A-Za-z]++[:,]?(?!\S)"
_CAPTURE_TYPES = {"INT": ":bigint", "NUMBER": ":double"}


def discover_templates(lines_df: DataFrame, column: str) -> DataFrame:
    """Return one row per template, with ``pattern_name``, ``template``, ``pattern``, ``line_count`` and ``example``."""
    line = as_column(column)
    signature = concat(
        regexp_extract(line, _PLAIN_WORD_REGEX, 0),
        lit("|"),
        regexp_replace(line, _TOKEN_REGEX, "$1$2*"),
    )
    token_parts = (
        regexp_extract_all(line, lit(_TOKEN_REGEX), group) for group in (1, 2, 3)
    )
    token_array = arrays_zip(*token_parts).cast(
        "array<struct<space: string, key: string, value: string>>"
    )
    tokens_df = (
        lines_df.select(
            line.alias("line"),
            sha2(signature, 256).alias("outline"),
            token_array.alias("tokens"),
        )
        .selectExpr("line", "outline", "posexplode(tokens) AS (place, token)")
        .selectExpr("outline", "place", "token.*", "IF(place = 0, line, NULL) AS line")
    )
    token_stats_df = tokens_df.groupBy("outline", "place", "space", "key").agg(
        expr("IF(min(value) = max(value), min(value), NULL) AS constant"),
        _infer_token_type().alias("shape"),
        bool_and(col("value").rlike(r'\A"[^"]*"\z')).alias("quoted"),
        count("*").alias("line_count"),
        F.min("line").alias("example"),
    )
    templates_df = (
        _add_template_fragments(token_stats_df)
        .groupBy("outline")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, template, pattern))) AS pieces"
            ),
            F.max("line_count").alias("line_count"),
            F.min("example").alias("example"),
        )
    )
    return templates_df.selectExpr(
        "concat('pattern_', left(outline, 16)) AS pattern_name",
        "array_join(pieces.template, '') AS template",
        "array_join(pieces.pattern, '') AS pattern",
        "line_count",
        "example",
    )


def _infer_token_type() -> Column:
    value = col("value")
    return coalesce(
        *(
            when(bool_and(value.rlike(rf"\A(?:{regex})\z")), name)
            for name, regex in BASE_PATTERNS.items()
        )
    )


def _add_template_fragments(token_stats_df: DataFrame) -> DataFrame:
    """Add the ``template`` and ``pattern`` fragments for each token."""
    # Column names are case-insensitive, so keys are too. Duplicate keys are suffixed with their token position.
    key_window = Window.partitionBy("outline", lower("key")).orderBy("place")
    base_name = expr("IF(key = '', 'field', replace(key, '=', ''))")
    is_first_occurrence = (col("key") != "") & (row_number().over(key_window) == 1)
    field_name = when(is_first_occurrence, base_name).otherwise(
        concat(base_name, lit("_"), col("place") + 1)
    )
    type_suffix = coalesce(
        *(
            when(col("shape") == name, suffix)
            for name, suffix in _CAPTURE_TYPES.items()
        ),
        lit(""),
    )
    capture = when(col("quoted"), format_string('"%%{DATA:%s}"', field_name)).otherwise(
        format_string("%%{%s:%s%s}", "shape", field_name, type_suffix)
    )
    literal = when((col("key") == "") & ~col("constant").rlike(r"\d"), col("constant"))
    escaped_literal = regexp_replace(literal, r"[\\^$.|?*+()\[\]{}]", r"\\$0")
    return token_stats_df.withColumns(
        {
            "template": concat("space", "key", coalesce(literal, lit("<*>"))),
            "pattern": concat("space", "key", coalesce(escaped_literal, capture)),
        }
    )
