"""Column expressions for arrays of spans, which are structs with a `start` and an exclusive `end`.

All operations are row-local, so they need no shuffle, and scale near-linearly with the span count.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

CONTEXT_CHARS = 40
_SCAN_CHUNK_SIZE = 256


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for each element when it is referenced inside a lambda.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Appending to an array copies it, so this scans each chunk first and then the chunk totals.
    """

    def scan(array: Column) -> Column:
        return aggregate(
            F.slice(array, 2, size(array)),
            F.slice(array, 1, 1),
            lambda acc, value: array_append(acc, combine(element_at(acc, -1), value)),
        )

    def scan_chunks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(_SCAN_CHUNK_SIZE))
        return transform(
            starts, lambda start: bind(F.slice(array, start, _SCAN_CHUNK_SIZE), scan)
        )

    def propagate_totals(chunks: Column, totals: Column) -> Column:
        return transform(
            chunks,
            lambda chunk, i: when(i == 0, chunk).otherwise(
                transform(chunk, lambda value: combine(totals[i - 1], value))
            ),
        )

    def merge_chunks(chunks: Column) -> Column:
        totals = bind(
            transform(chunks, lambda chunk: try_element_at(chunk, lit(-1))), scan
        )
        return flatten(bind(totals, lambda bound: propagate_totals(chunks, bound)))

    return bind(bind(values, scan_chunks), merge_chunks)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match an empty string.

    Each match is a span in code points with its `value` and the context `before` and `after` it.
    Context is limited to `CONTEXT_CHARS` characters and stops at the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return bind(gaps, lambda bound: build_spans(values, bound))

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def build_union(starts: Column, max_ends: Column) -> Column:
        union_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        union_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(union_starts, union_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        endpoints = struct(
            sorted_spans["start"].alias("starts"), max_ends.alias("reach")
        )
        return bind(
            endpoints, lambda bound: build_union(bound["starts"], bound["reach"])
        )

    return bind(sort_array(spans), merge_sorted)


def complement(spans: Column, length: Column) -> Column:
    """Return the gaps, possibly empty, around sorted disjoint spans from 0 to `length`."""
    starts = array_prepend(spans["end"], lit(0))
    return zip_with(starts, array_append(spans["start"], length), span)


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its start and end offsets."""
    return struct(start.alias("start"), end.alias("end"))


def kind_sort_key(kinds: Sequence[str], kind: Column) -> Column:
    """Return the position of `kind` in `kinds`, for use as a span sort key."""
    return array_position(lit(list(kinds)), kind)


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort spans by the columns that `key` returns for each span."""
    keyed = transform(spans, lambda s: struct(*key(s), s.alias("span")))
    return sort_array(keyed)["span"]


def listed(spans: Column) -> Column:
    """Format spans that have a `kind` as a comma-separated string of `kind:start:end` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
