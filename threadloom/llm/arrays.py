"""Array expressions for per-document processing: prefix scans, binary search and regex match offsets.

They use only built-in functions and take at most ``O(n log n)`` time on ``n`` elements.
"""

import json
import operator
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may then use it inside other lambdas."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a list or dict as a single literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def split_characters(text: Column) -> Column:
    """Split ``text`` into an array of strings, one per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of ``values`` with the associative function ``combine``.

    Each pass doubles the range that an element covers. Appending to an array would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i >= step, combine(acc[i - step], x)).otherwise(x)
        )

    return let(
        values, lambda array: aggregate(_powers_of_two(size(array)), array, scan_step)
    )


def count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. Both arguments should be cheap to evaluate."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(size(sorted_values))), lit(0), search_step)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)`` structs.

    Offsets are zero-based, in code points, with ``end`` exclusive. ``pattern`` must not match the empty string.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, zip_with(matches, end_offsets, _make_span)
        ).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _make_span(match: Column, end: Column) -> Column:
    return struct(
        (end - length(match)).alias("start"), end.alias("end"), match.alias("value")
    )


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two from 1 up to ``limit``."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
