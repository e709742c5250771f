"""Test the slot lookup table and shard assignment."""

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from millrace.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.comparing import assert_rows


def reference_shard_owners(num_shards: int, num_slots: int) -> list[int]:
    preferences = []
    for shard in range(num_shards):
        start, stride = (
            xxh64_intdigest(f"{name} {shard}".encode()) for name in ("start", "stride")
        )
        preferences.append(
            [
                (start + i * (stride % (num_slots - 1) + 1)) % num_slots
                for i in range(num_slots)
            ]
        )
        assert sorted(preferences[-1]) == list(range(num_slots))
    owners = [None] * num_slots
    for i in range(num_slots):
        owners[
            next(slot for slot in preferences[i % num_shards] if owners[slot] is None)
        ] = (i % num_shards)
    return owners


def test_slot_table_is_balanced_and_stable_when_shard_is_added():
    before = build_slot_table(100)
    after = build_slot_table(101)
    assert set(Counter(before).values()) == {655, 656} and set(before) == set(
        range(100)
    )
    assert sum(old != new for old, new in zip(before, after)) < 0.03 * len(before)


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1)])
def test_rejects_invalid_shard_and_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_shard_assignments_match_slot_table_after_round_trip(spark, tmp_path):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "'same' AS text", "pmod(xxhash64(string(id)), 101) AS slot"
    )
    write_shards(assign_shards(docs, 3, 101), str(tmp_path / "shards"))
    owners = reference_shard_owners(3, 101)
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")),
        [(*row, owners[row.slot]) for row in docs.collect()],
    )
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


def test_edge_case_documents_and_empty_input(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs.selectExpr("*", "'old' AS shard"), 5, 101)
    assert_rows(
        sharded_df.filter("shard BETWEEN 0 AND 4").drop("shard"), odd_docs.collect()
    )
    assert sharded_df.filter("doc_id = 6").select("shard").distinct().count() == 1
    assert assign_shards(no_docs, 5, 101).isEmpty()
