"""Secret detection using known signatures and sliding-window entropy.

The scan uses only built-in row-level expressions, so it needs no shuffle or Python UDF.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from threadloom.llm.arrays import (
    split_characters,
    collection_literal,
    let,
    find_match_spans,
    prefix_scan,
)
from threadloom.llm.columns import sanitize_text


@dataclass(frozen=True)
class Signature:
    """A rule that flags a ``pattern`` match as ``kind`` if its ``group`` has at least ``min_length`` characters.

    ``hint`` is an optional, cheaper prefilter pattern that must occur in every such secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags a run of ``alphabet`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        hint=r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{8}""",
    ),
    Signature("access", "AKIA[A-Z0-9]{12,}"),
    Signature("hex", "[0-9a-f]{32,}"),
)

# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.4),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# High-entropy false positives: UUIDs, identifiers or paths made of words and numbers, integrity
# digests, placeholders, and sequential letters or digits.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]++(?![A-Za-z])|[/_-])++$",
    r"^sha(?:1|256|384|512)-",
    r"(?i:example|sample|dummy|placeholder|changeme|xxxxx)",
    r"(?i:abcdefgh|01234567|12345678)",
)

# Counts are bytes, packed eight per bigint. Sums of c * log2(c) are fixed-point to avoid floating-point drift.
_MAX_WINDOW = 127
_FIXED_POINT_SCALE = 2**32


def scan_secrets(
    documents: DataFrame,
    *,
    text: str = "text",
    signatures: Sequence[Signature] = SIGNATURES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(start, end, kind, entropy)`` of each finding in the full text.

    Offsets are zero-based code points, end exclusive. Findings are sorted by start, then by kind in the order
    listed, and different kinds may overlap. A high-entropy run is dropped if it is nested in another, or if an
    ``allow_list`` pattern matches it or its enclosing string. Signature matches are always kept and have null
    entropy. Null and empty texts have no findings. Duplicate rows are preserved, an existing ``secrets``
    column is replaced, and empty input gives empty output.
    """

    def find_secrets(clean_text: Column) -> Column:
        span_arrays = [
            _find_signature_spans(clean_text, signature, order)
            for order, signature in enumerate(signatures)
        ]
        if classes:
            span_arrays.append(
                _drop_nested_spans(
                    _find_entropy_spans(
                        clean_text, classes, allow_list, len(signatures)
                    )
                )
            )
        return transform(
            sort_array(concat(*span_arrays)), lambda span: span.dropFields("order")
        )

    return documents.withColumn("secrets", let(sanitize_text(text), find_secrets))


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters; null if there are fewer.

    A window's entropy is ``log2(window) - sum(c * log2(c)) / window`` over its character counts. Each step
    removes one character, adds one and updates the sum incrementally, so its cost is independent of window size.
    """
    if not 1 <= window <= _MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {_MAX_WINDOW}")
    terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(max(count, 1)))
        for count in range(window + 1)
    ]
    term_deltas = collection_literal(
        [current - previous for previous, current in pairwise(terms)], "array<bigint>"
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        word_index = shiftright(symbol, 3)
        shift = symbol.bitwiseAND(7) * 8
        count = (
            call_function("shiftright", state["counts"][word_index], shift)
            .bitwiseAND(0xFF)
            .cast("int")
        )
        step = call_function("shiftleft", lit(delta).cast("bigint"), shift)
        counts = transform(
            state["counts"],
            lambda packed, i: when(i == word_index, packed + step).otherwise(packed),
        )
        return _make_entropy_state(
            counts,
            state["total"] + delta * term_deltas[count + min(delta, 0)],
            state["least"],
        )

    def update_min(state: Column, i: Column) -> Column:
        min_total = when(i >= window - 1, least(state["least"], state["total"]))
        return _make_entropy_state(state["counts"], state["total"], min_total)

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            trimmed = when(
                i >= window, update_count(state, symbols[i - window], -1)
            ).otherwise(state)
            return let(
                let(trimmed, lambda acc: update_count(acc, symbols[i], 1)),
                lambda updated: update_min(updated, i),
            )

        zero_counts = collection_literal(
            [0] * math.ceil(len(alphabet) / 8), "array<bigint>"
        )
        initial_state = _make_entropy_state(
            zero_counts, lit(0).cast("bigint"), lit(None).cast("bigint")
        )
        return aggregate(
            transform(symbols, lambda _, i: i), initial_state, slide_window
        )["least"]

    symbols = transform(
        split_characters(run), lambda character: instr(lit(alphabet), character) - 1
    )
    return math.log2(window) - let(symbols, find_min_total) / float(
        _FIXED_POINT_SCALE * window
    )


def _make_entropy_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"), total.alias("total"), min_total.alias("least")
    )


def _make_span(
    start: Column, end: Column, order: int, kind: str, entropy: Column
) -> Column:
    fields = {
        "start": start,
        "order": lit(order),
        "end": end,
        "kind": lit(kind),
        "entropy": entropy,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _find_signature_spans(text: Column, signature: Signature, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], signature.pattern, signature.group))
            >= signature.min_length
        )

    search_text = (
        when(text.rlike(signature.hint), text).otherwise("") if signature.hint else text
    )
    matches = F.filter(
        find_match_spans(search_text, signature.pattern), meets_min_length
    )
    null_entropy = lit(None).cast("double")
    return transform(
        matches,
        lambda match: _make_span(
            match["start"], match["end"], order, signature.kind, null_entropy
        ),
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_order: int,
) -> Column:
    """Find candidate strings in one pass, then search them for high-entropy runs of each character class."""

    def is_not_allowlisted(match: Column) -> Column:
        return ~match["value"].rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )

    def scan_class(candidate: Column, order: int, char_class: CharacterClass) -> Column:
        def score_run(run: Column) -> Column:
            entropy = max_window_entropy(
                run["value"], char_class.alphabet, char_class.window
            )
            offset = candidate["start"]
            return _make_span(
                offset + run["start"],
                offset + run["end"],
                order,
                char_class.kind,
                entropy,
            )

        runs = F.filter(
            find_match_spans(
                candidate["value"],
                _build_run_pattern(char_class.alphabet, char_class.window),
            ),
            is_not_allowlisted,
        )
        return F.filter(
            transform(runs, score_run),
            lambda span: span["entropy"] >= char_class.min_bits,
        )

    def scan_candidate(candidate: Column) -> Column:
        return concat(
            *(
                scan_class(candidate, order, char_class)
                for order, char_class in enumerate(classes, first_order)
            )
        )

    candidate_pattern = _build_run_pattern(
        "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    return flatten(
        transform(
            F.filter(find_match_spans(text, candidate_pattern), is_not_allowlisted),
            scan_candidate,
        )
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span. For identical ranges, keep the kind listed first."""

    def add_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            span.alias("span"),
        )

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > get(max_ends, i - 1)),
            ),
        )

    return let(sort_array(transform(spans, add_sort_key))["span"], keep_outermost)
