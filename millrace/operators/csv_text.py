"""Parse CSV documents stored in a column, using each document's own header.

Spark's file reader applies one header to every file in a scan, which misaligns values when files
have different columns. This module reads any mix of headers in a single pass, using built-in
functions and no shuffle.

Records end in LF or CRLF. Quoted fields may contain commas, line breaks and ``""`` as an escaped
quote. Blank lines and a byte-order mark are skipped. Empty fields and missing trailing fields are
null, and extra fields are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    expr,
    forall,
    get,
    inline,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.names import as_column, quoted
from millrace.functions.text import strict_cast
from millrace.operators.columns import other_columns

# Possessive quantifiers keep matching time linear and stack depth constant for fields of any length.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_END = r"\r?\n|\z"
_RECORD = rf'(?!{_LINE_END})(?:[^"\r\n]++(?={_LINE_END})|{_FIELD}(?:,{_FIELD})*+)'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

INFERRED_TYPES = (BooleanType(), LongType(), DoubleType())


def split_documents(documents: DataFrame, column: str) -> DataFrame:
    """Replace a column of CSV text or UTF-8 bytes with its ``header`` names and unparsed ``records``.

    The result is the ``documents`` input for the other functions in this module.
    """
    passthrough_cols = _quoted_other_columns(documents, [column])
    text = expr(f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM string({quoted(column)}))")
    lines = documents.select(
        *passthrough_cols, regexp_extract_all(text, lit(_RECORD), 0).alias("_lines")
    )
    return lines.select(
        *passthrough_cols,
        coalesce(_fields(get("_lines", 0)), array()).alias("header"),
        expr("slice(_lines, 2, size(_lines)) AS records"),
    )


def conform_records(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per record, with its ``record_no`` and the ``schema`` columns, matched by exact name.

    A value is null if the document lacks the column or the value cannot be cast to the column's type.
    """
    raw_df = _extract_text_columns(documents, schema.names)
    return raw_df.withColumns(
        {
            field.name: strict_cast(field.name, field.dataType)
            for field in _non_string_schema(schema)
        }
    )


def find_unparseable_values(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return ``record_no``, ``column_name`` and ``value`` for each field that ``conform_records`` cannot cast."""

    def build_parse_error(field: StructField) -> Column:
        raw_value = as_column(field.name)
        error = struct(lit(field.name).alias("column_name"), raw_value.alias("value"))
        return when(
            raw_value.isNotNull() & strict_cast(raw_value, field.dataType).isNull(),
            error,
        )

    cast_schema = _non_string_schema(schema)
    errors = array(*map(build_parse_error, cast_schema)).cast(
        "array<struct<column_name: string, value: string>>"
    )
    raw_df = _extract_text_columns(documents, cast_schema.names)
    return raw_df.select(
        *_quoted_other_columns(raw_df, cast_schema.names), inline(errors)
    ).dropna(subset="column_name")


def parse_records_as_maps(documents: DataFrame) -> DataFrame:
    """Return one row per record, with its ``header``, ``record_no`` and a ``fields`` map of name to string value.

    A document with no records yields one row with null ``record_no`` and ``fields``.
    """
    with_names = documents.withColumn("_names", array_distinct("header"))
    records = _explode_records(
        with_names, expr("transform(_names, name -> array_position(header, name))")
    )
    fields = expr("IF(record_no IS NULL, NULL, map_from_arrays(_names, _values))")
    return records.withColumn("fields", fields).drop("_names", "_values")


def infer_types(documents: DataFrame) -> DataFrame:
    """Return one row per document and column, with the narrowest type that fits all of its values.

    The output columns are ``column_no``, ``column_name``, ``inferred_type`` and ``value_count``. Each
    type check short-circuits at the first value that fails to cast.
    """

    def type_name_if_castable(data_type: DataType) -> Column:
        all_castable = forall(
            "_values", lambda value: strict_cast(value, data_type).isNotNull()
        )
        return when((size("_values") > 0) & all_castable, data_type.simpleString())

    passthrough_cols = _quoted_other_columns(documents, ["header", "records"])
    values_sql = (
        f"array_compact(transform(_rows, _fields -> {_field_text_sql('place')}))"
    )
    column_sql = f"named_struct('column_no', place + 1, 'column_name', name, '_values', {values_sql})"
    parsed_df = documents.withColumn("_rows", transform("records", _fields))
    return parsed_df.selectExpr(
        *passthrough_cols, f"inline(transform(header, (name, place) -> {column_sql}))"
    ).select(
        *passthrough_cols,
        "column_no",
        "column_name",
        coalesce(*map(type_name_if_castable, INFERRED_TYPES), lit("string")).alias(
            "inferred_type"
        ),
        expr("bigint(size(_values)) AS value_count"),
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its non-empty values. Reads ``df`` twice."""

    def infer_type_position(name: str) -> Column:
        raw_value = as_column(name)
        type_checks = (
            bool_and(
                when(raw_value != "", strict_cast(raw_value, data_type).isNotNull())
            )
            for data_type in INFERRED_TYPES
        )
        return array_position(array(*type_checks, lit(True)), True)

    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    types = (
        (*INFERRED_TYPES, StringType())[position - 1]
        for position in df.agg(*map(infer_type_position, string_cols)).first()
    )
    return df.withColumns(
        {
            name: strict_cast(name, data_type)
            for name, data_type in zip(string_cols, types)
        }
    )


def with_declared_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns to ``types``. Empty strings cast to null, and any other invalid value raises an error."""

    def cast_or_raise(name: str) -> Column:
        raw_value = as_column(name)
        type_name = types[name].simpleString()
        cast_error = raise_error(
            concat(
                lit(f"The column {name} is {type_name}, unlike this value: "), raw_value
            )
        )
        return when(
            raw_value != "", coalesce(raw_value.try_cast(type_name), cast_error)
        )

    return df.withColumns(
        {
            name: cast_or_raise(name)
            for name in types
            if not isinstance(types[name], StringType)
        }
    )


def parse_record_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. An empty field is null unless it was quoted."""
    return transform(
        _split_raw_fields(record), lambda field: when(field != "", _unquote(field))
    )


def _quoted_other_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [quoted(name) for name in other_columns(df, names)]


def _non_string_schema(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if not isinstance(field.dataType, StringType)]
    )


def _field_text_sql(index_sql: str) -> str:
    return f"IF(get(_fields, {index_sql}) = '', NULL, get(_fields, {index_sql}))"


def _fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Most records have no quotes and only need a plain split."""
    return when(
        record.contains('"'), transform(_split_quoted_fields(record), _unquote)
    ).otherwise(split(record, ","))


def _split_raw_fields(record: Column) -> Column:
    return when(record.contains('"'), _split_quoted_fields(record)).otherwise(
        split(record, ",")
    )


def _split_quoted_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _explode_records(documents: DataFrame, positions: Column) -> DataFrame:
    """Return one row per record, with its ``record_no`` and the ``_values`` at the given 1-based positions.

    Positions are computed once per document. A document with no records has a null ``record_no``.
    """
    passthrough_cols = _quoted_other_columns(documents, ["records"])
    # With a non-outer explode, Spark would add a filter that splits every document a second time.
    records = documents.withColumn("_places", positions).selectExpr(
        *passthrough_cols, "_places", "posexplode_outer(records) AS (_index, _record)"
    )
    return records.withColumn("_fields", _fields(col("_record"))).selectExpr(
        *passthrough_cols,
        "_index + 1L AS record_no",
        f"transform(_places, place -> {_field_text_sql('int(place) - 1')}) AS _values",
    )


def _extract_text_columns(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per record, with a string column for each name."""
    records = _explode_records(
        documents, array(*(array_position("header", name) for name in names))
    )
    value_exprs = (
        f"_values[{index}] AS {quoted(name)}" for index, name in enumerate(names)
    )
    return records.filter("record_no IS NOT NULL").selectExpr(
        *_quoted_other_columns(records, ["header", "_values"]), *value_exprs
    )
