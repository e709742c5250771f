"""Test the trie against a brute-force enumeration of all conversation prefixes. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from millrace.llm import prefix_trie as module
from millrace.llm.prefix_trie import (
    number_turns,
    build_prefix_trie,
    with_end_digests,
    with_last_turns,
)
from tests.comparing import assert_rows
from tests.llm.texts import LONG_TEXT

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations: dict[int, list[tuple]]):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        saved_bytes = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode())
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        num_leaves = len(set(subtree) - set(parents))
        yield ids[0], len(node), parent_id, len(ids), parents.count(
            node
        ), num_leaves, saved_bytes, sha256(terminal_ids.encode()).hexdigest()


@pytest.mark.parametrize(("band_turns", "shard_rows"), [(32, 1000), (3, 25), (1, 60)])
def test_trie_is_independent_of_band_and_shard_size(
    table, monkeypatch, as_if_huge, band_turns, shard_rows
):
    monkeypatch.setattr(module, "BAND_TURNS", band_turns)
    monkeypatch.setattr(module, "SHARD_ROWS", shard_rows)
    rng = Random(band_turns)
    sample_turns = [("user", "hi"), ("user", "é" * 5), ("bot", "hi")]
    common_prefix = rng.choices(sample_turns, k=6)
    conversations = {
        conv_id: common_prefix[: rng.randint(0, 9)]
        + rng.choices(sample_turns, k=rng.choice([0, 0, 1, 3, 6]))
        for conv_id in rng.sample(range(-50, 500), 150)
    }
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    trie = build_prefix_trie(
        number_turns(table(TURN_SCHEMA, *rows)),
        table("conv_id bigint", *zip(conversations)),
    )
    assert_rows(with_end_digests(trie), reference_trie(conversations))


def test_distributes_duplicate_conversations_across_shards(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARD_ROWS", 500)
    turns_df = spark.range(8000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "'hello' AS text"
    )
    trie = build_prefix_trie(number_turns(turns_df))
    assert max(len(row.members) for row in trie.ends.collect()) < 1000
    assert_rows(
        with_end_digests(trie),
        reference_trie(dict.fromkeys(range(4000), [("user", "hello")] * 2)),
    )


def test_handles_edge_case_turns(table):
    rows = [
        *[
            (1, 5, "b", "x"),
            (1, None, "z", None),
            (1, 5, "a", "y"),
            (1, 5, "a", "x"),
            (1, 5, "a", "x"),
        ],
        *[(2, 0, "z", ""), (2, 1, "a", "x"), (2, 2, None, LONG_TEXT)],
        *[
            (3, 0, "z", ""),
            (3, 1, "a", "x"),
            (3, 2, "", LONG_TEXT),
            (4, 0, "", "z"),
            (None, 0, "a", "x"),
        ],
    ]
    colliding_cols = (
        f"'other' AS {name}" for name in ("place", "digest", "rivals", "band", "listed")
    )
    long_turns = [("z", ""), ("a", "x"), ("", LONG_TEXT)]
    expected = {
        1: [("z", ""), ("a", "x"), ("a", "x"), ("a", "y"), ("b", "x")],
        2: long_turns,
        3: long_turns,
        4: [("", "z")],
    }
    turns_df = table(TURN_SCHEMA, *rows).selectExpr("*", *colliding_cols)
    trie = build_prefix_trie(number_turns(turns_df))
    assert_rows(with_end_digests(trie), reference_trie(expected))
    last_turns = [
        (*node[:2], *[(None, None), *expected[node[0]]][node[1]])
        for node in reference_trie(expected)
    ]
    assert_rows(
        with_last_turns(trie.nodes, turns_df).select(
            "conv_id", "depth", "role", "text"
        ),
        last_turns,
    )


def test_handles_empty_input(table):
    turns_df = number_turns(table(TURN_SCHEMA))
    assert with_end_digests(build_prefix_trie(turns_df)).isEmpty()
    assert_rows(
        with_end_digests(
            build_prefix_trie(turns_df, table("conv_id bigint", (7,), (7,)))
        ),
        reference_trie({7: []}),
    )
