"""Column expressions for span arrays. A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    when,
    zip_with,
)

_SCAN_CHUNK_SIZE = 128


def listed(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Spans must be sorted by start; overlapping spans share one placeholder."""

    def redact_encoded(utf32: Column) -> Column:
        def build_segment(prev_end: Column, span: Column) -> Column:
            start = coalesce(span["start"], length(text))
            # The decoder strips a leading byte-order mark, so prepend one to preserve any BOM in the text itself.
            gap = concat(
                lit(b"\0\0\xfe\xff"),
                substring(utf32, 4 * prev_end + 1, 4 * (start - prev_end)),
            )
            placeholder = concat(lit("["), span["kind"], lit("]"))
            return when(
                start >= prev_end, concat_ws("", decode(gap, "UTF-32"), placeholder)
            )

        max_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
        return array_join(zip_with(max_ends, spans, build_segment), "")

    # UTF-32 is fixed-width, so segments can be sliced by offset without rescanning the text from the start.
    return when(size(spans) == 0, text).otherwise(
        _evaluate_once(encode(text, "UTF-32"), redact_encoded)
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty int array, with 0 as the initial value.

    Every append copies its array, so results are accumulated in small chunks and flattened at the end.
    """

    def scan_element(acc: Column, x: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), x)))

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        results = aggregate(
            chunk, array(element_at(element_at(acc, -1), -1)), scan_element
        )
        return concat(acc, array(F.slice(results, 2, _SCAN_CHUNK_SIZE)))

    def scan_array(values: Column) -> Column:
        starts = sequence(lit(1), size(values), lit(_SCAN_CHUNK_SIZE))
        chunks = transform(
            starts, lambda start: F.slice(values, start, _SCAN_CHUNK_SIZE)
        )
        initial = array(array(lit(0))).cast("array<array<int>>")
        return aggregate(
            chunks, initial, scan_chunk, lambda acc: flatten(F.slice(acc, 2, size(acc)))
        )

    return _evaluate_once(numbers, scan_array)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable, so nested lambdas do not re-evaluate it for every element."""
    return transform(array(value), func)[0]
