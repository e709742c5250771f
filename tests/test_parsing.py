"""Tests for grok patterns, log template discovery and CSV parsing. All lines and documents are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from millrace.frames import as_schema, create_literal_df
from millrace.operators.csv_text import (
    conform_records,
    parse_records_as_maps,
    split_documents,
)
from millrace.operators.grok import grok, matches
from millrace.operators.templates import discover_templates
from millrace.plans.logs.feeds import parse_log_events
from millrace.plans.logs.quality import find_unrecognized_lines
from millrace.plans.logs.queries import discover_log_patterns
from millrace.sources.tables import load_table
from tests.comparing import assert_rows
from tests.odd_tables import make_log_line

FIELDS = st.text('ab ,"\r\n\U0001f600', max_size=5)


def test_grok_extracts_typed_columns_and_keeps_unmatched_lines(table):
    lines = [
        'GET 007 ""',
        'PUT 9999999999 "$1\\"',
        "GET 1",
        'GET 1 ""\n',
        "\na\nb",
        "",
        None,
    ]
    parsed_df = grok(
        table("line string", *zip(lines)),
        "line",
        '(GET|PUT) %{INT:size:int} "%{DATA:note}"',
    )
    assert parsed_df.dtypes[1:] == [("size", "int"), ("note", "string")]
    assert_rows(parsed_df.drop("line"), [(7, ""), (None, "$1\\"), *[(None, None)] * 5])


@pytest.mark.parametrize("pattern", ["%{COLOUR:a}", "%{INT:a} %{INT:a}"])
def test_grok_rejects_invalid_patterns(table, pattern):
    with pytest.raises(ValueError):
        grok(table("line string"), "line", pattern)


def test_missing_feeds_do_not_change_event_schema(table):
    df = table(
        "file_name string, message string",
        ("cart_a.log.1", make_log_line("cart", "2025-01-01T00:00:00Z", 1)),
    )
    assert parse_log_events(df).dtypes == parse_log_events(df.limit(0)).dtypes
    assert_rows(
        parse_log_events(df).select("user_action", "time_pretty"),
        [("cart_add", "2025-01-01 00:00")],
    )


def test_templates_keep_constant_tokens_and_capture_variable_tokens(table):
    messages = [
        'WARN (retry) ann n=1 n=2 why="a b"',
        'WARN (retry) bo n=1.5 n=2 why=""',
        "INFO up",
        "INFO up",
    ]
    templates_df = discover_templates(table("line string", *zip(messages)), "line")
    warning_pattern = r'WARN \(retry\) %{WORD:field_3} n=%{NUMBER:n:double} n=%{INT:n_5:bigint} why="%{DATA:why}"'
    expected = [
        ("WARN (retry) <*> n=<*> n=<*> why=<*>", warning_pattern, 2),
        ("INFO up", "INFO up", 2),
    ]
    assert_rows(templates_df.select("template", "pattern", "line_count"), expected)


def test_discovered_patterns_match_all_unrecognized_lines(spark, data_dir):
    lines_df = find_unrecognized_lines(load_table(spark, data_dir, "activity_logs"))
    templates = discover_log_patterns(spark, data_dir).collect()
    masks = [
        row[0]
        for row in lines_df.select(
            array(*(matches("message", t.pattern) for t in templates))
        ).collect()
    ]
    assert all(map(any, masks))
    assert (
        sum(template.line_count for template in templates)
        == len(masks)
        > len(templates)
    )
    assert all(
        sum(match_flags) >= template.line_count
        for template, match_flags in zip(templates, zip(*masks))
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=60),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trips_arbitrary_fields_with_reordered_columns(
    spark, records, quoting
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("c", "a", "b"), *records])
    documents_df = split_documents(
        create_literal_df(spark, [(buffer.getvalue(),)], "text string"), "text"
    )
    expected = [
        (row_number, a or None, b or None, c or None)
        for row_number, (c, a, b) in enumerate(records, 1)
    ]
    assert_rows(
        conform_records(documents_df, as_schema("a string, b string, c string")),
        expected,
    )


def test_parses_malformed_csv(table):
    text = '\ufeffa,B\r\n\r\n5" pipe,x\n\nshort\n1,2,surplus\nlone\rreturn,\n,\n"never closed,\nx'
    df = conform_records(
        split_documents(table("text string", (text,)), "text"),
        as_schema("a string, b string"),
    )
    values = ['5" pipe', "short", "1", "lone\rreturn", None, "never closed,\nx"]
    assert_rows(
        df, [(row_number, value, None) for row_number, value in enumerate(values, 1)]
    )


def test_parses_csv_with_no_records_or_duplicate_headers(table):
    documents_df = table(
        "id int, text string", (1, ""), (2, None), (3, "a,b"), (4, "a,a\n1,2")
    )
    records_df = parse_records_as_maps(split_documents(documents_df, "text")).select(
        "id", "header", "fields"
    )
    assert_rows(
        records_df,
        [
            (1, [], None),
            (2, [], None),
            (3, ["a", "b"], None),
            (4, ["a", "a"], {"a": "1"}),
        ],
    )


def test_multi_megabyte_csv_field_is_not_truncated(table):
    documents_df = split_documents(
        table("text string", ('a\n"' + '""x\n,' * 500_000 + '"',)), "text"
    )
    assert (
        conform_records(documents_df, as_schema("a string")).first().a
        == '"x\n,' * 500_000
    )
