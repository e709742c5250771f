"""Tests that an incremental join view matches a full recompute after each batch and processes only changed data."""

from collections import Counter
from functools import partial
from random import Random

import pytest

from millrace.operators import merge
from millrace.operators.joins import override_from
from millrace.operators.widening import IncompatibleSchemaError
from millrace.storage import tables
from millrace.storage.tables import HistoryTable, VersionedTable
from millrace.storage.views import JoinView
from tests.comparing import assert_rows
from tests.plans import count_bytes_read

FACTS = "fact int, key string, value string"
DIMENSION = "key string, value string"


@pytest.fixture
def view(spark, tmp_path) -> JoinView:
    return JoinView(
        spark, str(tmp_path), "t", ["key"], partial(override_from, keys=["key"])
    )


def reference_join(facts: list[tuple], dimension: list[tuple]) -> Counter:
    matches = {
        key: [value for dim_key, value in dimension if key and dim_key == key] or [None]
        for _, key, _ in facts
    }
    return Counter(
        (fact, key, dim_value or value)
        for fact, key, value in facts
        for dim_value in matches[key]
    )


def test_view_and_change_feed_match_reference_across_failed_batches(
    view, table, monkeypatch, stop_once, as_if_huge
):
    monkeypatch.setattr(tables, "TIER_PARTS", 3)
    monkeypatch.setattr(merge, "LISTED_KEYS", 2)
    rng = Random(0)
    keys = [*"aaaabcdef", None]
    values = ["x", "y", None]
    facts, dimension, before, changes = [], [], Counter(), []
    failure_points = [(VersionedTable, "publish"), (HistoryTable, "append")]
    failure_points += [(view.dimension, "replace"), (view.joined, "replace"), None]
    for batch_id, fail_at in enumerate(failure_points):
        new_facts = [
            (rng.randrange(3), rng.choice(keys), rng.choice(values)) for _ in range(15)
        ]
        dimension = dimension[2:] + [
            (rng.choice(keys), rng.choice(values)) for _ in range(4 - batch_id)
        ]
        refresh = partial(
            view.refresh,
            table(FACTS, *new_facts),
            table(DIMENSION, *dimension),
            batch_id,
        )
        if fail_at:
            stop_once(*fail_at)
            with pytest.raises(RuntimeError, match="stopped"):
                refresh()
        refresh()
        facts += new_facts
        after = reference_join(facts, dimension)
        assert_rows(view.current(), after.elements())
        changes += [
            (batch_id, *row, after[row] - before[row])
            for row in after | before
            if after[row] != before[row]
        ]
        before = after
    view.refresh(table(FACTS, (9, "a", "replayed")), table(DIMENSION), 1)
    assert any(delta < 0 for *_, delta in changes)
    assert_rows(view.changes(), changes)


def test_refresh_completes_interrupted_batch_and_rejects_out_of_order_batch(
    view, table, stop_once
):
    stop_once(HistoryTable, "append")
    with pytest.raises(RuntimeError, match="stopped"):
        view.refresh(table(FACTS, (1, "a", None)), table(DIMENSION, ("a", "x")), 1)
    view.refresh(table(FACTS), table(DIMENSION, ("a", "y")), 5)
    assert_rows(
        view.changes(), [(1, 1, "a", "x", 1), (5, 1, "a", "x", -1), (5, 1, "a", "y", 1)]
    )
    with pytest.raises(ValueError, match="comes after"):
        view.refresh(table(FACTS), table(DIMENSION), 3)


def test_refresh_does_not_read_or_rewrite_facts_for_unchanged_keys(
    spark, view, table, tmp_path, configure
):
    configure(
        {"parquet.hadoop.vectored.io.enabled": "false", "parquet.block.size": "200000"}
    )
    select_exprs = (
        "int(id) AS fact",
        "string(id % 500) AS key",
        "sha2(string(id), 512) AS value",
    )
    facts_df = spark.range(150_000).selectExpr(*select_exprs)
    view.refresh(facts_df, table(DIMENSION, ("7", "x"), ("8", "x")), 0)
    table_bytes = sum(
        file.stat().st_size for file in (tmp_path / "t").rglob("*.parquet")
    )
    for batch_id, (value, expected_rows_written) in enumerate(
        [("x", 1), ("y", 301)], 1
    ):
        dimension_df = table(DIMENSION, ("8", "x"), ("7", value))
        refresh = partial(
            view.refresh, table(FACTS, (-1, "8", None)), dimension_df, batch_id
        )
        assert count_bytes_read(spark, refresh) < table_bytes / 20
        assert view.joined.history.read([batch_id]).count() == expected_rows_written


def test_refresh_stores_only_dimension_changes_and_joins_only_affected_rows(
    spark, view, table, tmp_path
):
    def join_and_count(facts_df, dimension_df):
        dimension_row_counts.append(dimension_df.count())
        return override_from(facts_df, dimension_df, ["key"])

    def get_size_bytes() -> int:
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    dimension_row_counts, view.join = [], join_and_count
    dimension_df = spark.range(50_000).selectExpr(
        "string(id) AS key", "IF(id = 8, 'x', sha1(string(id))) AS value"
    )
    view.refresh(table(FACTS, (1, "7", None)), dimension_df, 0)
    initial_bytes = get_size_bytes()
    view.refresh(
        table(FACTS, (2, "8", None)),
        dimension_df.selectExpr("key", "IF(key = '7', 'y', value) AS value"),
        1,
    )
    assert get_size_bytes() - initial_bytes < initial_bytes / 50
    assert max(dimension_row_counts) < 10
    assert_rows(view.dimension.history.read([1]), [("7", "y")])
    assert_rows(view.current(), [(1, "7", "y"), (2, "8", "x")])


def test_dimension_allows_dropped_and_widened_columns_but_rejects_incompatible_types(
    view, table
):
    view.refresh(
        table(FACTS, (1, "a", "own")),
        table(f"{DIMENSION}, rate bigint", ("a", "x", 1)),
        0,
    )
    pytest.raises(
        IncompatibleSchemaError,
        view.refresh,
        table(FACTS, (2, "a", None)),
        table("key string, rate string"),
        1,
    )
    for batch_id in (1, 2):
        view.refresh(
            table(FACTS), table("rate double, key string", (1.5, "a")), batch_id
        )
    assert_rows(
        view.changes(),
        [
            (0, 1, "a", "x", 1.0, 1),
            (1, 1, "a", "x", 1.0, -1),
            (1, 1, "a", "own", 1.5, 1),
        ],
    )
    assert view.dimension.history.last_batch() == 1
