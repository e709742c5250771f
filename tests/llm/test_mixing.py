"""Test mix targets against iterative redistribution, and sampling against a reference sampler and exhaustive search."""

import os
from collections import Counter
from itertools import cycle
from random import Random

import pytest
from xxhash import xxh64_intdigest

from millrace.llm.mixing import mix_sources, plan_mix
from millrace.llm.queries import source_mix
from tests.brute_force import read_rows
from tests.comparing import assert_rows
from tests.llm.texts import DOCUMENT_SCHEMA, split_words


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, weight in uncapped.items()
            if weight * scale > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def compute_round_robin_targets(docs: list[dict]) -> tuple[Counter, dict]:
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    return sizes, reference_targets(sizes, dict(zip(sources, cycle((5, 2, 1)))))


def reference_sample(docs: list[tuple], word_budget: float) -> set[int]:
    """Select IDs of documents that fit the word budget, in Pareto sampling order, until at most 0.1% of it remains."""
    sizes = {doc_id: len(split_words(text)) for doc_id, text, _ in docs}

    def compute_pareto_rank(doc: tuple) -> float:
        key = 42
        for part in (
            doc[0].to_bytes(8, "little"),
            f"={doc[2]}".encode(),
            doc[1].encode(),
        ):
            key = xxh64_intdigest(part, key)
        uniform = (
            (
                xxh64_intdigest(
                    key.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42)
                )
                >> 12
            )
            + 0.5
        ) / 2**52
        inclusion_prob = (
            sizes[doc[0]] * word_budget / sum(size**2 for size in sizes.values())
        )
        return uniform / (1 - uniform) * max(1 - inclusion_prob, 0) / inclusion_prob

    sampled_ids, remaining = set(), word_budget
    for doc_id, *_ in sorted(docs, key=compute_pareto_rank):
        if sizes[doc_id] <= remaining and remaining > word_budget / 1000:
            sampled_ids.add(doc_id)
            remaining -= sizes[doc_id]
    return sampled_ids


def compute_min_target_error(sizes: list[int], target: float) -> float:
    totals = {0}
    for size in sizes:
        totals = {total + copies * size for total in totals for copies in range(4)}
    return min(abs(total - target) for total in totals)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_sources_meet_targets_within_tolerance(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = read_rows(data_dir, "documents")
    sampled_words = Counter()
    sizes, targets = compute_round_robin_targets(docs)
    rows_by_id = {row.doc_id: row for row in source_mix(spark, data_dir).collect()}
    for doc in docs:
        row, source = rows_by_id.pop(doc["doc_id"]), doc["source"]
        assert row[1:4] == (
            len(split_words(doc["text"])),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 3
        # With only ten documents per source, a target may be unreachable without dropping a full copy.
        assert (
            scale == "sf0.001" or abs(row.copies - targets[source] / sizes[source]) < 1
        )
        sampled_words[source] += row.taken
    assert not rows_by_id and sampled_words == pytest.approx(targets, rel=0.01)


def test_sample_skips_oversized_document_and_matches_reference(table):
    rng = Random(0)
    sizes = [20_000, *(rng.randint(5, 200) for _ in range(300))]
    docs = [(doc_id, "w " * size, "a") for doc_id, size in enumerate(sizes)]
    sampled_ids = reference_sample(docs, sum(sizes) / 8)
    assert 0 not in sampled_ids and sum(
        sizes[doc_id] for doc_id in sampled_ids
    ) == pytest.approx(sum(sizes) / 8, rel=0.002)
    assert_rows(
        mix_sources(table(DOCUMENT_SCHEMA, *docs), [1], share=1 / 8).select("doc_id"),
        zip(sampled_ids),
    )


def test_skips_duplicate_rows_whose_total_size_exceeds_target(spark):
    base_df = spark.range(8 * 2500).selectExpr(
        "id div 8 AS number", "string(id % 8) AS source"
    )
    docs_df = base_df.selectExpr(
        "least(number, 1500) AS doc_id",
        "repeat('w ', IF(number < 1500, 3, 30)) AS text",
        "source",
    )
    mixed_rows = mix_sources(docs_df, [1], share=0.1).collect()
    assert max(row.doc_id for row in mixed_rows) < 1500
    assert [
        3 * count for count in Counter(row.source for row in mixed_rows).values()
    ] == pytest.approx([3450] * 8, rel=0.001)


def test_small_sources_have_near_optimal_target_error(table):
    rng = Random(1)
    sizes = {
        f"s{n}": [int(rng.lognormvariate(4, 1.5)) + 1 for _ in range(rng.randint(1, 8))]
        for n in range(90)
    }
    docs = [
        (doc_id, "w " * size, source)
        for source in sizes
        for doc_id, size in enumerate(sizes[source])
    ]
    sampled_words, targets = Counter(), {}
    for row in plan_mix(table(DOCUMENT_SCHEMA, *docs), (5, 2, 1)).collect():
        assert 0 <= row.copies <= 3
        sampled_words[row["row"].source] += row.copies * row["size"]
        targets[row["row"].source] = row.target
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= max(
            0.01 * target,
            compute_min_target_error(sizes[source], target) + 0.005 * target,
        )


def test_sampling_is_size_weighted_and_independent_of_partitioning(spark, request):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('w ', IF(id % 2 = 0, 10, 30)) AS text",
        "IF(id < 2000, 'hot', 'rare') AS source",
    )

    def count_sampled_copies(df) -> Counter:
        return Counter(
            row.doc_id
            for row in mix_sources(df, {"hot": 1, "rare": 5}).select("doc_id").collect()
        )

    baseline = count_sampled_copies(docs_df)
    num_short, num_long = (
        sum(baseline[doc_id] for doc_id in range(start, 2000, 2)) for start in (0, 1)
    )
    assert abs(
        10 * num_short + 30 * num_long - 10_000
    ) <= 10 and num_long / num_short == pytest.approx(3, rel=0.3)
    assert {baseline[doc_id] for doc_id in range(2000, 3000)} == {2, 3}
    request.getfixturevalue("as_if_huge")
    assert count_sampled_copies(docs_df.repartition(7)) == baseline


def test_handles_edge_case_documents_and_capped_sources(odd_docs):
    sizes, targets = compute_round_robin_targets(
        [row.asDict() for row in odd_docs.collect()]
    )
    plan_df = plan_mix(odd_docs, (5, 2, 1))
    assert_rows(plan_df.select("row.*"), odd_docs.collect())
    for row in plan_df.collect():
        source = row["row"].source
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.copies == 3 if source != "b" else row.copies <= 1


def test_handles_empty_input(no_docs):
    mixed_df = mix_sources(no_docs, (5, 2, 1))
    assert mixed_df.dtypes == no_docs.dtypes and mixed_df.isEmpty()
