"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import re
from random import Random

from millrace.llm import decontamination
from millrace.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from millrace.llm.rows import rows_with
from tests.comparing import assert_rows
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    shingles,
)

ITEM_SCHEMA = "item_id bigint, text string"


def test_containment_threshold_is_exact_for_all_item_sizes(table, nothing_broadcast):
    rng = Random(1)
    items = [
        (size, generate_text(size, size))
        for size in (1, 2, 3, 4, 5, 6, 9, 14, 20, 21, 29, 37, 54, 68, 69, 300)
    ]
    texts = [text.upper().replace(" ", ",\n") for _, text in items]
    for size, text in items:
        offsets = range(max(size // 5 - 2, 0), size // 5 + 2)
        texts += [
            " ".join([generate_text(1000 + size, 200), *text.split()[offset:]])
            for offset in offsets
        ]
        texts += [
            replace_words(text, rng.sample(range(size), 1 + size // 25))
            + " "
            + generate_text(999, 50)
            for _ in range(4)
        ]

    def get_shingles(text: str, item: str) -> set[tuple]:
        return shingles(re.findall(r"\w+", text.lower()), min(len(item.split()), 5))

    overlaps = [
        (
            doc_id,
            item_id,
            len(get_shingles(text, item) & get_shingles(item, item)),
            len(get_shingles(item, item)),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    ]
    assert any(5 * overlap == 4 * size for *_, overlap, size in overlaps)
    assert any(0.7 < overlap / size < 0.8 for *_, overlap, size in overlaps)
    docs_df = table(
        DOCUMENT_SCHEMA, *((doc_id, text, "a") for doc_id, text in enumerate(texts))
    )
    expected = [
        (*pair, overlap / size)
        for *pair, overlap, size in overlaps
        if 5 * overlap >= 4 * size
    ]
    assert_rows(
        find_contamination(docs_df, table(ITEM_SCHEMA, *items)).drop("doc_key"),
        expected,
    )


def test_finds_short_and_cjk_items_in_long_documents(table):
    question = "中国最长的河流是哪一条它流经了哪些主要省份"
    items_df = table(ITEM_SCHEMA, (1, "Who wrote Moby Dick?"), (2, f"{question}？"))
    quotes = [
        '"who wrote MOBY DICK"',
        f"老师问{question}大家都不知道",
        "Who wrote Moby? Dick.",
        "Who wrote Moby",
        question[:9],
    ]
    texts = [f"{LONG_TEXT} {quote} {generate_text(1, 50)}" for quote in quotes]
    docs_df = table(
        "doc_id int, text string",
        *enumerate([*texts, f"{generate_text(1, 50)} who wrote Moby Dick"]),
    )
    assert_rows(
        find_contamination(docs_df, items_df).drop("doc_key"),
        [(0, 1, 1.0), (1, 2, 1.0), (2, 1, 1.0), (5, 1, 1.0)],
    )


def test_phrase_shared_by_all_items_generates_no_candidates(table, monkeypatch):
    def rows_with_spy(docs_df, key, candidates_df):
        candidate_counts.append(candidates_df.count())
        return rows_with(docs_df, key, candidates_df)

    candidate_counts = []
    template = generate_text(7, 20)
    monkeypatch.setattr(decontamination, "rows_with", rows_with_spy)
    items = [
        (item_id, f"{template} {generate_text(100 + item_id, 15)}")
        for item_id in range(60)
    ]
    texts = [
        f"{generate_text(9, 30)} {items[3][1]}",
        *(f"{template} {generate_text(200 + seed, 40)}" for seed in range(50)),
    ]
    docs_df = table(
        DOCUMENT_SCHEMA, *((doc_id, text, "a") for doc_id, text in enumerate(texts))
    )
    assert_rows(
        find_contamination(docs_df, table(ITEM_SCHEMA, *items)).drop("doc_key"),
        [(0, 3, 1.0)],
    )
    assert candidate_counts == [1]


def test_handles_edge_case_documents_and_items(table, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items_df = table(
        ITEM_SCHEMA,
        (1, suffix),
        (1, suffix),
        (None, generate_text(2, 20)),
        (2, None),
        (3, ""),
    )
    contaminated = [
        text in (LONG_TEXT, generate_text(2, 30)) for _, text, _ in EDGE_CASE_ROWS
    ]
    expected_flags = [
        (row[0], flag, int(flag), float(flag))
        for row, flag in zip(EDGE_CASE_ROWS, contaminated)
    ]
    assert_rows(flag_contaminated(odd_docs, items_df), expected_flags)
    clean_rows = [
        row for row, flag in zip(odd_docs.collect(), contaminated) if not flag
    ]
    assert_rows(drop_contaminated(odd_docs, items_df), clean_rows)


def test_handles_empty_inputs(table, odd_docs, no_docs):
    assert find_contamination(odd_docs, table(ITEM_SCHEMA)).isEmpty()
    assert flag_contaminated(
        no_docs, table(ITEM_SCHEMA, (1, generate_text(1, 9)))
    ).isEmpty()
