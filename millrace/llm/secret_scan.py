"""Detect passwords, keys and tokens in text using a trigram index.

Each rule's regex runs only on the candidate documents returned by its trigram query. A regex with
no required trigrams runs on every document. The scan uses only native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from millrace.llm.rows import select_keyed_texts, with_decisions
from millrace.llm.spans import redacted, prefix_scan
from millrace.llm.trigrams import search_index, build_trigram_index, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A Java regex ``pattern`` for one ``kind`` of secret. It must not match the empty string.

    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic heuristics: password assignments, cloud access keys and long hex strings.
GENERAL_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Secrets in published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = (*GENERAL_RULES, *FORMAT_RULES)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, the ``spans`` of detected secrets, and the ``redacted`` text.

    Each span has a ``start`` and an exclusive ``end`` in code points, the index of its ``rule`` and that
    rule's ``kind``. Spans are sorted by start, then rule, and spans from different rules may overlap.
    ``index`` is an optional precomputed ``build_trigram_index`` result for the same documents.

    Null text is treated as empty and has no spans. Long texts are scanned in full. Rows are scanned
    independently, even with null or duplicate ids. Other columns are ignored and cannot cause name
    collisions. Empty input returns an empty result.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    queries = {
        rule_idx: query
        for rule_idx, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    candidates = search_index(
        index or build_trigram_index(docs, id_col, text_col), queries
    )
    texts = select_keyed_texts(docs, id_col, text_col).fillna({"text": ""})
    text, rule_spans = col("text"), []
    for rule_idx, rule in enumerate(rules):
        is_candidate = (
            coalesce(array_contains("meets", rule_idx), lit(False))
            if rule_idx in queries
            else lit(True)
        )
        rule_spans.append(
            when(
                is_candidate & text.rlike(rule.pattern),
                _find_rule_spans(text, rule_idx, rule),
            ).otherwise(array())
        )
    scanned = with_decisions(texts, col("doc_key"), candidates).withColumn(
        "spans", sort_array(concat(*rule_spans))
    )
    return scanned.select(
        col("id").alias(id_col), "spans", redacted(text, col("spans")).alias("redacted")
    )


def _find_rule_spans(text: Column, rule_idx: int, rule: Rule) -> Column:
    """Return a rule's match spans. Spark exposes no match offsets, so they are summed from match and gap lengths."""

    def get_lengths(group: int) -> Column:
        return transform(regexp_extract_all(text, lit(rule.pattern), group), F.length)

    def build_span(match: Column) -> Column:
        start = (match["end"] - match["length"]).alias("start")
        end = match["end"].alias("end")
        return struct(
            start, lit(rule_idx).alias("rule"), end, lit(rule.kind).alias("kind")
        )

    offset_deltas = zip_with(
        split(text, rule.pattern),
        get_lengths(0),
        lambda gap, length: F.length(gap) + length,
    )
    matches = arrays_zip(
        prefix_scan(offset_deltas, add).alias("end"),
        get_lengths(0).alias("length"),
        get_lengths(rule.group).alias("checked"),
    )
    return transform(
        F.filter(matches, lambda match: match["checked"] >= rule.min_length), build_span
    )
