"""Join fact tables to dimension tables.

None of these joins forces a broadcast, because dimensions grow with the data. Spark broadcasts a
side that it knows is small. Otherwise, rows with a skewed key are distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, grouping, lit, when

from millrace.frames import create_literal_df
from millrace.functions.names import as_column, quoted
from millrace.operators.columns import (
    conform_to_schema,
    other_columns,
    select_columns,
    rename_columns,
    union_by_name,
)
from millrace.operators.skew import two_sided_salted_join


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on null-safe key equality, leaving skew handling to adaptive query execution (AQE).

    AQE only splits a skewed key when both sides come directly from a shuffle. With plain equality,
    a right side that was just grouped by the join keys would skip its shuffle; here it gets its own.
    Use ``salted_join`` instead if ``left`` may contain duplicate rows.
    """
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left.join(
        rename_columns(right, key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def shared_columns(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the non-key columns present in both DataFrames, using the order and casing of ``left``."""
    right_cols = {name.lower() for name in right.columns}
    return [name for name in other_columns(left, keys) if name.lower() in right_cols]


def join_with_suffix(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    suffix: str = "_right",
) -> DataFrame:
    """Equi-join on non-null keys, preserving left column order and suffixing conflicting right column names."""
    right = rename_columns(
        right, {name: name + suffix for name in shared_columns(left, right, keys)}
    )
    return select_columns(
        two_sided_salted_join(left, right, keys, how),
        [*left.columns, *other_columns(right, keys)],
    )


def override_from(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a dimension and override fact values with its non-null values.

    Shared columns keep their type from the fact table. Duplicate keys in the dimension
    duplicate the matching fact rows.
    """
    suffix = "_of_dimension"
    fact_types = {field.name: field.dataType for field in facts.schema}

    def apply_override(name: str) -> Column:
        return coalesce(
            as_column(name + suffix).cast(fact_types[name]), as_column(name)
        )

    shared_cols = shared_columns(facts, dimension, keys)
    joined_df = join_with_suffix(facts, dimension, keys, "left", suffix)
    return joined_df.withColumns(
        {name: apply_override(name) for name in shared_cols}
    ).drop(*(name + suffix for name in shared_cols))


def audit_overrides(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the outcomes of ``override_from`` for matched fact rows, per shared column.

    A value is ``confirmed`` or ``overridden`` if both sides are non-null, ``filled`` if only the
    dimension has a value, ``kept`` if only the fact has one, and ``both_null`` otherwise.

    Matches are counted without running the join: each side is aggregated to counts per key and value,
    and those counts are multiplied. Keys duplicated on both sides therefore cause no row explosion.
    """
    shared_cols = shared_columns(facts, dimension, keys)
    facts = select_columns(facts, [*keys, *shared_cols])
    combined_df = union_by_name(
        facts.withColumn("_fact", lit(True)), conform_to_schema(dimension, facts.schema)
    )
    key_cols = [*map(as_column, keys)]
    value_cols = [*map(as_column, shared_cols)]
    value_counts = (
        combined_df.dropna(subset=[*map(quoted, keys)])
        .groupingSets(
            [[*key_cols, value] for value in value_cols], *key_cols, *value_cols
        )
        .agg(
            coalesce(
                *(when(grouping(quoted(name)) == 0, name) for name in shared_cols)
            ).alias("column_name"),
            expr("count(_fact) AS _facts"),
            expr("count(*) - count(_fact) AS _entries"),
        )
        .withColumn(
            "_present",
            expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in shared_cols)),
        )
    )
    key_counts = value_counts.groupBy(*key_cols, "column_name").agg(
        expr("sum(IF(_present, _facts * _entries, 0)) AS equal"),
        expr("sum(IF(_present, _facts, 0)) AS facts_with"),
        expr("sum(IF(_present, 0, _facts)) AS facts_without"),
        expr("sum(IF(_present, _entries, 0)) AS entries_with"),
        expr("sum(IF(_present, 0, _entries)) AS entries_without"),
    )
    outcomes = {
        "confirmed": "equal",
        "overridden": "facts_with * entries_with - equal",
        "filled": "facts_without * entries_with",
        "kept": "facts_with * entries_without",
        "both_null": "facts_without * entries_without",
    }
    column_names_df = create_literal_df(
        facts.sparkSession, zip(shared_cols), "column_name string"
    )
    totals = (
        expr(f"coalesce(sum({count_sql}), 0) AS {outcome}")
        for outcome, count_sql in outcomes.items()
    )
    return (
        union_by_name(key_counts, column_names_df).groupBy("column_name").agg(*totals)
    )
