"""Test the license scanner's filtered join against a brute-force comparison of all blocks and templates."""

from itertools import pairwise
from random import Random

import pytest

from millrace.llm.licenses import TEMPLATES, scan_licenses
from tests.comparing import assert_rows
from tests.llm.texts import EDGE_CASE_ROWS, split_words


@pytest.mark.parametrize("tenths", [6, 9])
def test_candidate_filters_have_no_false_negatives(table, tenths):
    def get_bigrams(words: list[str]) -> set[tuple]:
        return set(pairwise(words))

    rng = Random(tenths)
    vocabulary = [f"w{index}" for index in range(5)]
    templates = {
        f"t{size:02}": rng.choices(vocabulary, k=size) for size in (3, 5, 10, 11, 40)
    }
    docs = [
        [rng.choices(vocabulary, range(4, 9), k=rng.randint(1, 70)) for _ in range(4)]
        for _ in range(50)
    ]
    expected = [
        (
            doc_id,
            block_index,
            label,
            len(get_bigrams(block) & get_bigrams(template))
            / len(get_bigrams(template)),
        )
        for doc_id, blocks in enumerate(docs)
        for block_index, block in enumerate(blocks)
        for label, template in templates.items()
        if 10 * len(get_bigrams(block) & get_bigrams(template))
        >= tenths * len(get_bigrams(template))
    ]
    docs_df = table(
        "doc_id int, text string",
        *enumerate(" other.\n".join(map(" ".join, blocks)) for blocks in docs),
    )
    result_df = scan_licenses(
        docs_df,
        {label: [" ".join(words)] for label, words in templates.items()},
        {},
        tenths / 10,
    )
    assert 50 < len(expected) < 900
    assert_rows(result_df.selectExpr("doc_id", "inline(notices)"), expected)


def test_labels_license_notices_and_locates_mentions(table):
    wrapped_notice = TEMPLATES["mit"][-1].replace("any person", "anyone\n   person")
    cases = [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["gpl"],
            [7],
        ),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], [2]),
        (f"Hello.\n{wrapped_notice} (the Software).", ["mit"], []),
        ("Released under the BSD License.", ["bsd"], []),
        ("Licensed under CC BY 4.0.", ["cc-by"], [2]),
        (
            "It is under the terms of the GNU Lesser General Public License.",
            ["lgpl"],
            [9],
        ),
        ("She studied at MIT under the dean and lost her driving license.", [], []),
        ("All seats are reserved for those with voting rights.", [], []),
        ("ALL!\nrights... reserved cc_by éall rights", [], [0, 3]),
    ]
    result_df = scan_licenses(
        table("doc_id int, text string", *enumerate(case[0] for case in cases))
    )
    expected = [
        (doc_id, labels, word_offsets)
        for doc_id, (_, labels, word_offsets) in enumerate(cases)
    ]
    assert_rows(result_df.select("doc_id", "notices.label", "mentions.word"), expected)


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    assert_rows(
        scan_licenses(odd_docs),
        [
            (doc_id, len(split_words(text)), [], [])
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert scan_licenses(no_docs).isEmpty()
