"""Test the indexed secret scan against a brute-force regex scan. All secrets in this file are synthetic."""

import re
from hashlib import sha256
from random import Random

import pytest

from millrace.llm.queries import secret_report
from millrace.llm.secret_scan import GENERAL_RULES, RULES, Rule, scan_secrets
from millrace.llm.trigrams import (
    CHUNK_BYTES,
    Query,
    search_index,
    build_trigram_index,
    build_trigram_query,
)
from millrace.storage.scratch import materialize
from tests.brute_force import read_rows
from tests.comparing import assert_rows
from tests.llm.texts import DOCUMENT_SCHEMA, LONG_TEXT, EDGE_CASE_ROWS

REFERENCE_HEX_RULE = Rule("hex", "[0-9a-f]+", min_length=24)


def reference_spans(text: str | None, rules=RULES) -> list[tuple]:
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(
            REFERENCE_HEX_RULE if rule.kind == "hex" else rule for rule in rules
        )
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )


def meets(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(meets(part, text) for part in query.parts)


@pytest.mark.parametrize(
    "pattern",
    [
        "abc|bca",
        "a(bc)+ab?ca",
        "(?i)ab[ac]{2}",
        "(abc.*|cc+)bab",
        r"\bab(?=c)cA",
        "(abc){1,}",
        "a{3,4}b*",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern):
    random = Random(0)
    query = build_trigram_query(pattern)
    texts = [
        "".join(random.choices(["a", "b", "c", "A", " ", "ab", "bc", "ca"], k=9))
        for _ in range(4000)
    ]
    matching_texts = [text for text in texts if re.search(pattern, text)]
    assert matching_texts and all(meets(query, text.lower()) for text in matching_texts)
    assert not all(meets(query, text.lower()) for text in texts)


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cde", "a[^b]c", "aéb"],
)
def test_patterns_without_required_trigram_have_no_query(pattern):
    assert build_trigram_query(pattern) is None


def test_materialized_index_prunes_candidates_and_supports_scan(
    table, nothing_broadcast
):
    docs = table(
        "doc_id int, text string",
        (1, "a TOKEN: abcdef!"),
        (2, "tok oke ken"),
        (3, "toke"),
    )
    index = materialize(build_trigram_index(docs))
    assert search_index(index, {0: build_trigram_query("token")}).count() == 2
    assert_rows(
        scan_secrets(docs, index=index).select("redacted"),
        zip(["a [assign]!", "tok oke ken", "toke"]),
    )


def test_spans_match_reference_on_edge_case_texts(table, odd_docs):
    texts = [
        "token=token: abcdefg",
        "\N{GRINNING FACE}é Api_Key\" : 'AKIA" + "Z" * 16 + " AKIA" + "Z" * 15,
        f"secret={'ab12' * 6} {'f' * 23} ſecret=abcdefg",
        "passwd=x passwd=abcdef " * 300,
        f"{LONG_TEXT} ghp_{'x' * 36} https://ann:pw@host",
        "-----BEGIN RSA PRIVATE KEY-----\nxyz\n-----END RSA PRIVATE KEY-----",
        *("." * (CHUNK_BYTES - offset) + "token=abcdef" for offset in range(1, 5)),
    ]
    rows = [(10 + index, text, None) for index, text in enumerate(texts)]
    actual = scan_secrets(
        odd_docs.unionByName(table(DOCUMENT_SCHEMA, *rows), allowMissingColumns=True)
    ).collect()
    expected = [
        (doc_id, reference_spans(text)) for doc_id, text, _ in EDGE_CASE_ROWS + rows
    ]
    assert sorted(
        ((row.doc_id, list(map(tuple, row.spans))) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    redacted = {row.doc_id: row.redacted for row in actual}
    assert (redacted[2], redacted[12]) == ("", f"[assign] {'f' * 23} ſecret=abcdefg")


def test_redacts_long_text_with_many_secrets_in_one_pass(table):
    text = "token=abcdef\N{ZERO WIDTH NO-BREAK SPACE}\N{GRINNING FACE} " * 50_000
    result_df = scan_secrets(table(DOCUMENT_SCHEMA, (1, text, None)), GENERAL_RULES[:1])
    assert result_df.select("redacted").first().redacted == text.replace(
        "token=abcdef", "[assign]"
    )


def test_empty_input_and_no_indexed_rules(table, no_docs):
    assert scan_secrets(no_docs).isEmpty()
    assert (
        scan_secrets(table(DOCUMENT_SCHEMA, (1, "a" * 24, None)), [REFERENCE_HEX_RULE])
        .first()
        .redacted
        == "[hex]"
    )


def test_report_counts_and_hashes_general_rule_matches(spark, sample_data):
    expected = []
    for doc in read_rows(sample_data, "documents"):
        general_spans, all_spans = reference_spans(
            doc["text"], GENERAL_RULES
        ), reference_spans(doc["text"])
        general_csv, all_csv = (
            ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
            for spans in (general_spans, all_spans)
        )
        counts = (
            sum(span[1] == rule_index for span in general_spans)
            for rule_index in range(3)
        )
        expected.append(
            (doc["doc_id"], *counts, sha256(general_csv.encode()).hexdigest(), all_csv)
        )
    assert_rows(secret_report(spark, sample_data), expected)
