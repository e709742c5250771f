"""Tests for type widening when appending batches with changing column types."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.types import DataType, DoubleType
from millrace.operators.widening import (
    IncompatibleSchemaError,
    find_common_type,
    needed_widenings,
)
from millrace.storage.tables import HistoryTable
from tests.comparing import assert_rows

NOON = datetime(2025, 3, 9, 12, 0, 0, 1)


@pytest.mark.parametrize(
    "types",
    [
        ("int", "smallint", "int"),
        ("float", "int", "double"),
        ("void", "date", "date"),
        ("decimal(5,3)", "decimal(6,1)", "decimal(8,3)"),
        ("bigint", "decimal(3,2)", "decimal(22,2)"),
        (
            "map<int,array<int>>",
            "map<bigint,array<float>>",
            "map<bigint,array<double>>",
        ),
        ("struct<a:bigint>", "struct<a:int,b:date>", "struct<a:bigint,b:date>"),
        ("string", "int", None),
        ("date", "timestamp", None),
        ("decimal(38,0)", "decimal(2,1)", None),
        ("decimal(3,2)", "double", None),
        ("array<bigint>", "array<double>", None),
        ("struct<a:int>", "struct<A:string>", None),
    ],
)
def test_find_common_type_returns_narrowest_compatible_type(spark, types):
    left_type, right_type, expected = (ddl and DataType.fromDDL(ddl) for ddl in types)
    assert (
        find_common_type(left_type, right_type)
        == find_common_type(right_type, left_type)
        == expected
    )


@pytest.mark.parametrize(
    ("value", "fits"),
    [(2**53, True), (2**53 + 1, False), (-(2**63), True), (2**63 - 1, False)],
)
def test_bigint_to_double_widening_must_be_lossless_on_either_side(table, value, fits):
    bigint_df = table("a bigint", (value,), (None,))
    double_df = table("A double", (0.5,))
    for check in (
        partial(needed_widenings, bigint_df, double_df),
        partial(needed_widenings, double_df, bigint_df),
    ):
        if fits:
            assert set(check().values()) <= {DoubleType()}
        else:
            pytest.raises(IncompatibleSchemaError, check).match("value would change")


def test_history_stays_readable_after_interrupted_widening_and_rejected_batches(
    spark, table, tmp_path, stop_once
):
    history = HistoryTable(spark, str(tmp_path), "t")
    history.append(
        table("n bigint, zip string", (1, "007")).selectExpr("*", "NULL AS note"), 0
    )
    stop_once(HistoryTable, "compact")
    append_wider_batch = partial(
        history.append, table("n double, zip string, note string", (1.9, None, "x")), 1
    )
    pytest.raises(RuntimeError, append_wider_batch).match("stopped")
    assert_rows(history.read(), [(1.0, "007", None)])
    append_wider_batch()
    for incompatible_df in (table("zip int", (7,)), table("n bigint", (2**53 + 1,))):
        pytest.raises(IncompatibleSchemaError, history.append, incompatible_df, 2)
    history.append(table("n int", (3,)), 2)
    assert_rows(
        history.numbered(),
        [(1.0, "007", None, 0), (1.9, None, "x", 1), (3.0, None, None, 2)],
    )


def test_late_batch_can_add_columns_and_widen_types(spark, table, tmp_path):
    history = HistoryTable(spark, str(tmp_path), "t")
    history.append(table("n int", (1,)), 9)
    history.append(table("n int, note string", (2, "late")), 5)
    history.append(table("n bigint", (2**40,)), 3)
    history.compact()
    assert_rows(history.numbered(), [(1, None, 9), (2, "late", 5), (2**40, None, 3)])
