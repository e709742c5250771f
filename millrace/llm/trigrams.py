"""Build a trigram inverted index and translate regular expressions into Boolean queries against it.

Based on Cox, "Regular expression matching with a trigram index" (2012). A text can match
``secret|api_?key`` only if it contains ``sec``, ``ecr``, ``cre`` and ``ret``, or all trigrams of another
alternative. Both the index and the queries are lowercased, so one index serves patterns in any case.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    lower,
    substring,
    transform,
    when,
)

from millrace.llm.rows import select_keyed_texts

CHUNK_BYTES = 1024
# A subpattern whose literal expansion exceeds these limits is treated as a wildcard, which only widens the query.
MAX_CLASS, MAX_SPELLINGS = 8, 64
# Java parses these differently from Python: nested and intersected classes, \v, octal escapes, Unicode case folding.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*u")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is set, otherwise OR."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, grams: Column) -> Column:
        """Return a Boolean column that is true where the trigram array satisfies the query."""
        clauses = (
            array_contains(grams, part) if isinstance(part, str) else part.holds(grams)
            for part in self.parts
        )
        return reduce(and_ if self.needs_all else or_, clauses)


def build_trigram_query(pattern: str) -> Query | None:
    """Return a query that every text matching the Java regex satisfies, or None if no required trigram is known."""
    try:
        return (
            None
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _sequence_query(syntax.parse(pattern))
        )
    except re.error:
        return None


def build_trigram_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one posting per distinct byte ``trigram`` of each lowercased text, with its ``row_key`` as ``doc_key``.

    Materialize the index to search the same documents repeatedly. Otherwise, Spark keeps only
    the postings that the search needs.
    """
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "text", lower("text").cast("binary")
    )
    # Split into overlapping chunks to bound the row size regardless of text length.
    starts = F.sequence(lit(1), greatest(length("text"), lit(1)), lit(CHUNK_BYTES))
    chunks = transform(starts, lambda start: substring("text", start, CHUNK_BYTES + 2))
    chunks_df = texts.select("doc_key", explode(chunks).alias("piece")).filter(
        "length(piece) >= 3"
    )
    positions_df = chunks_df.selectExpr(
        "doc_key", "piece", "explode(sequence(1, length(piece) - 2)) AS place"
    )
    return positions_df.selectExpr(
        "substring(piece, place, 3) AS trigram", "doc_key"
    ).distinct()


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each ``doc_key`` that satisfies at least one query, with the matching query ids in ``meets``.

    Postings are intersected per document, so a frequent trigram's long posting list never lands in a single task.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    # Cast to string because Spark's IN lookup uses a hash set for strings but a tree set for binary values.
    postings = index.withColumn("trigram", col("trigram").cast("string")).filter(
        col("trigram").isin(trigrams)
    )
    by_doc = postings.groupBy("doc_key").agg(collect_set("trigram").alias("present"))
    matches = array(
        *(
            when(query.holds(col("present")), query_id)
            for query_id, query in queries.items()
        )
    )
    return by_doc.select(
        "doc_key", array_compact(matches.cast("array<int>")).alias("meets")
    ).filter("size(meets) > 0")


def _sequence_query(sequence: Iterable[tuple]) -> Query | None:
    clauses, literal_run = [], {""}
    for opcode, arg in sequence:
        literals = _expand_literals(opcode, arg)
        if extended_run := _concat_literals([literal_run, literals]):
            literal_run = extended_run
        else:
            clauses += [
                _literals_query(literal_run),
                None if literals else _inner_query(opcode, arg),
            ]
            literal_run = literals or {""}
    return _and_query([*clauses, _literals_query(literal_run)])


def _inner_query(opcode, arg) -> Query | None:
    if opcode is syntax.SUBPATTERN or opcode in _REPEAT_OPCODES and arg[0] > 0:
        return _sequence_query(arg[-1])
    return _or_query(map(_sequence_query, arg[1])) if opcode is syntax.BRANCH else None


def _expand_literals(opcode, arg) -> set[str] | None:
    """Return all strings a regex element can match, lowercased, or None unless they form a small ASCII set."""

    def expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
        return _concat_literals(_expand_literals(*element) for element in sequence)

    def bounded_union(
        alternatives: list[set[str] | None], max_size: int
    ) -> set[str] | None:
        return (
            merged
            if all(alternatives)
            and len(merged := set().union(*alternatives)) <= max_size
            else None
        )

    if opcode is syntax.LITERAL:
        return {chr(arg).lower()} if arg < 128 else None
    if opcode is syntax.RANGE and arg[1] - arg[0] < MAX_CLASS:
        return bounded_union(
            [
                _expand_literals(syntax.LITERAL, code)
                for code in range(arg[0], arg[1] + 1)
            ],
            MAX_CLASS,
        )
    if opcode is syntax.IN:
        return bounded_union([_expand_literals(*member) for member in arg], MAX_CLASS)
    if opcode is syntax.BRANCH:
        return bounded_union(
            [expand_sequence(branch) for branch in arg[1]], MAX_SPELLINGS
        )
    if opcode is syntax.SUBPATTERN:
        return expand_sequence(arg[-1])
    if opcode in _REPEAT_OPCODES and arg[1] <= MAX_CLASS:
        literals = expand_sequence(arg[2])
        return bounded_union(
            [_concat_literals([literals] * n) for n in range(arg[0], arg[1] + 1)],
            MAX_SPELLINGS,
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _concat_literals(literal_sets: Iterable[set[str] | None]) -> set[str] | None:
    combined = {""}
    for literals in literal_sets:
        if literals is None or len(combined) * len(literals) > MAX_SPELLINGS:
            return None
        combined = {prefix + suffix for prefix in combined for suffix in literals}
    return combined


def _literals_query(literals: set[str]) -> Query | None:
    minimal = [
        text
        for text in sorted(literals)
        if not any(other in text for other in literals - {text})
    ]
    return _or_query(
        _and_query(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal
    )


def _and_query(parts: Iterable[Query | str | None]) -> Query | None:
    clauses = tuple(dict.fromkeys(part for part in parts if part))
    return Query(True, clauses) if clauses else None


def _or_query(parts: Iterable[Query | None]) -> Query | None:
    clauses = tuple(parts)
    return Query(False, clauses) if all(clauses) else None
