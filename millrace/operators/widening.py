"""Find common column types for two tables through lossless type widening.

Integers widen to larger integers and then to double, floats widen to double, and dates widen to timestamps
at midnight. Bigint to double and date to timestamp can be lossy, so every value is validated for those casts.

Decimals widen in precision and scale, and integers can widen to decimals. Structs can gain fields.
Types nested in structs, arrays and maps also widen, but only through casts that are always lossless.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, expr
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from millrace.functions.names import quoted

# Maps each widenable type to the next wider type.
NEXT_WIDER_TYPE = {
    ByteType(): ShortType(),
    ShortType(): IntegerType(),
    IntegerType(): LongType(),
    LongType(): DoubleType(),
    FloatType(): DoubleType(),
    DateType(): TimestampNTZType(),
}
# SQL predicates that check a value casts losslessly. The maximum bigint rounds up, which a round-trip cast would hide.
_LOSSLESS_CAST_CHECKS = {
    (
        LongType(),
        DoubleType(),
    ): "{0} = try_cast(double({0}) AS BIGINT) AND {0} < 9223372036854775807",
    (DateType(), TimestampNTZType()): "abs(bigint(unix_date({0}))) <= 106751991",
}
# Maximum decimal precision, and the minimum precisions Parquet needs to read 32- and 64-bit integers as decimals.
_MOST_DIGITS = 38
_INT_DIGITS = 10
_LONG_DIGITS = 20


class SchemaConflict(NamedTuple):
    """A column type conflict that prevents a load from being written to a table."""

    column_name: str
    table_type: str
    load_type: str
    reason: str


class IncompatibleSchemaError(ValueError):
    """Raised when type widening cannot resolve a load's ``conflicts`` with the table schema."""

    def __init__(self, conflicts: Sequence[SchemaConflict]):
        super().__init__(
            "; ".join(
                "{} is {} in the table and {} in the load: {}".format(*conflict)
                for conflict in conflicts
            )
        )
        self.conflicts = list(conflicts)


def find_common_type(left: DataType, right: DataType) -> DataType | None:
    """Return the narrowest type that both types widen to, or ``None``. ``NullType`` is compatible with every type."""
    match left, right:
        case (NullType(), other) | (other, NullType()):
            return other
        case (DecimalType(), DecimalType() | IntegralType()) | (
            IntegralType(),
            DecimalType(),
        ):
            integer_digits, scale = map(
                max,
                _get_integer_digits_and_scale(left),
                _get_integer_digits_and_scale(right),
            )
            return (
                DecimalType(integer_digits + scale, scale)
                if integer_digits + scale <= _MOST_DIGITS
                else None
            )
        case ArrayType(), ArrayType():
            element_type = _find_common_nested_type(left.elementType, right.elementType)
            return None if element_type is None else ArrayType(element_type)
        case MapType(), MapType():
            entry_types = _find_common_nested_type(
                left.keyType, right.keyType
            ), _find_common_nested_type(left.valueType, right.valueType)
            return None if None in entry_types else MapType(*entry_types)
        case StructType(), StructType():
            return _merge_struct_types(left, right)
    return next(
        (
            dtype
            for dtype in _get_widening_chain(left)
            if dtype in _get_widening_chain(right)
        ),
        None,
    )


def needed_widenings(stored: DataFrame, load: DataFrame) -> dict[str, DataType]:
    """Return the target type of each stored column that is too narrow for the load. Columns are matched by name.

    Raises ``IncompatibleSchemaError``, listing every conflict, if a column has no common type or a cast would
    change a value on either side. Only columns that need a potentially lossy cast are scanned.
    """

    def build_conflict(name: str, reason: str) -> SchemaConflict:
        return SchemaConflict(
            name, *(dtype.simpleString() for dtype in type_pairs[name]), reason
        )

    load_types = {name.lower(): dtype for name, dtype in get_column_types(load).items()}
    type_pairs = {
        name: (dtype, load_types.get(name.lower(), dtype))
        for name, dtype in get_column_types(stored).items()
    }
    common_types = {name: find_common_type(*pair) for name, pair in type_pairs.items()}
    conflicts = [
        build_conflict(name, "no type holds both")
        for name in type_pairs
        if common_types[name] is None
    ]
    for side, (df, side_label) in enumerate(
        [(stored, "a stored"), (load, "an arriving")]
    ):
        checks = {
            name: check
            for name in type_pairs
            if (
                check := _LOSSLESS_CAST_CHECKS.get(
                    (type_pairs[name][side], common_types[name])
                )
            )
        }
        if checks:
            check_results = df.agg(
                *(
                    every(expr(check.format(quoted(name))))
                    for name, check in checks.items()
                )
            ).first()
            lossy_cols = (
                name
                for name, is_lossless in zip(checks, check_results)
                if is_lossless is False
            )
            conflicts += [
                build_conflict(name, f"{side_label} value would change")
                for name in lossy_cols
            ]
    if conflicts:
        raise IncompatibleSchemaError(conflicts)
    return {
        name: dtype
        for name, dtype in common_types.items()
        if dtype.simpleString() != type_pairs[name][0].simpleString()
    }


def get_column_types(df: DataFrame) -> dict[str, DataType]:
    """Return a mapping of column names to data types."""
    return {field.name: field.dataType for field in df.schema}


def widen_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given wider types, ignoring names missing from ``df``. Struct fields are matched by name."""
    target_types = {name.lower(): dtype for name, dtype in types.items()}
    fields = [
        StructField(name, target_types.get(name.lower(), dtype))
        for name, dtype in get_column_types(df).items()
    ]
    return df.to(StructType(fields).toNullable())


def needs_rewrite(stored: DataType, target_type: DataType) -> bool:
    """Return whether this widening requires rewriting data files. The Parquet reader applies all others on read."""
    return (stored, target_type) == (
        LongType(),
        DoubleType(),
    ) or '"void"' in stored.json()


def _find_common_nested_type(left: DataType, right: DataType) -> DataType | None:
    common_type = find_common_type(left, right)
    return (
        None
        if (left, common_type) in _LOSSLESS_CAST_CHECKS
        or (right, common_type) in _LOSSLESS_CAST_CHECKS
        else common_type
    )


def _merge_struct_types(left: StructType, right: StructType) -> StructType | None:
    fields: dict[str, StructField] = {}
    for field in (*left, *right):
        existing_field = fields.get(field.name.lower(), field)
        if (
            common_type := _find_common_nested_type(
                existing_field.dataType, field.dataType
            )
        ) is None:
            return None
        fields[field.name.lower()] = StructField(existing_field.name, common_type)
    return StructType(list(fields.values()))


def _get_integer_digits_and_scale(dtype: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point."""
    if isinstance(dtype, DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    return _LONG_DIGITS if dtype == LongType() else _INT_DIGITS, 0


def _get_widening_chain(dtype: DataType) -> list[DataType]:
    return (
        [dtype, *_get_widening_chain(NEXT_WIDER_TYPE[dtype])]
        if dtype in NEXT_WIDER_TYPE
        else [dtype]
    )
