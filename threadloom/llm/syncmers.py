"""Document fingerprints from closed syncmers (Edgar, 2021), in built-in expressions only.

A text is a sequence of symbols, words by default. A k-mer is ``k`` adjacent symbols, and it is a closed
syncmer if the lowest-hashing of its substrings of ``s`` symbols is its first or its last. That depends on
nothing outside the k-mer, so a passage has the same anchors wherever it stands. About ``2 / (k - s + 1)``
of all k-mers are chosen, and every passage of ``2k - s - 1`` symbols holds one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    format_string,
    get,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threadloom.llm.arrays import count_below, let
from threadloom.llm.columns import sanitize_text

# The ranges leave out white space, and Thai, Lao, kana and Han, in which each character counts as a word.
WORD_PATTERN = r"[\x{21}-\x{DFF}\x{F00}-\x{2FFF}\x{A000}-\x{10FFFF}]+|\S"
CHARACTER_PATTERN = "(?s)."


def fingerprint_texts(
    documents: DataFrame,
    *,
    text: str = "text",
    output: str = "anchors",
    k: int = 5,
    s: int = 2,
    symbol: str = WORD_PATTERN
) -> DataFrame:
    """Add the fingerprint of each whole text: the ``(position, hash)`` of its closed syncmers, in text order.

    ``symbol`` is the pattern for one symbol, such as ``WORDS`` or ``CHARACTERS``, and positions count symbols
    from 0. An edge substring that ties for the lowest hash counts as lowest. A text too short to hold a
    syncmer has one anchor, for all of its symbols. So has an empty text, and null is the same. Repeated rows
    all stay, an input column named ``output`` is replaced, and an empty table stays empty.
    """
    if not 0 < s < k:
        raise ValueError("s must be between 1 and k - 1")

    def anchors(symbols: Column) -> Column:
        starts = _window_starts(symbols, s)
        hashes = transform(
            starts, lambda at: xxhash64(*(symbols[at + step] for step in range(s)))
        )
        return let(
            let(hashes, lambda substrings: _closed_syncmers(substrings, k, s)),
            lambda found: when(size(found) > 0, found).otherwise(
                array(_anchor_struct(lit(0), xxhash64(symbols)))
            ),
        )

    return documents.withColumn(
        output, let(regexp_extract_all(sanitize_text(text), lit(symbol), 0), anchors)
    )


def digest(anchors: Column) -> Column:
    """A fingerprint as 32 hex digits, for telling whether two are the same."""
    halves = (
        xxhash64(lit(half), anchors["hash"], anchors["position"]) for half in range(2)
    )
    return format_string("%016x%016x", *halves)


def likeness(left: Column, right: Column) -> Column:
    """How much of two fingerprints matches in position, from 0 to 1 (equal texts).

    It is the Jaccard similarity of their links: an anchor together with the one before it and their distance.
    So a moved passage matches, but the same anchors in another order or spacing do not. A repeated link matches
    as often as both texts have it.
    """

    def jaccard(ours: Column, theirs: Column) -> Column:
        return let(
            size(array_intersect(ours, theirs)),
            lambda both: both / (size(ours) + size(theirs) - both),
        )

    return let(
        let(left, _build_anchor_links),
        lambda ours: let(
            let(right, _build_anchor_links), lambda theirs: jaccard(ours, theirs)
        ),
    )


def shared_passages(left: Column, right: Column, k: int = 5) -> Column:
    """Where two texts agree, from their fingerprints: ``(left_start, right_start, length)`` in symbols.

    Each left anchor is matched to its first occurrence on the right, and overlapping matches with the same
    offset between the texts are chained. The one anchor of a very short text counts as ``k`` symbols long.
    """

    def matches(by_hash: Column) -> Column:
        def match(anchor: Column, partner: Column) -> Column:
            offset = partner["position"] - anchor["position"]
            found = struct(anchor["position"].alias("position"), offset.alias("offset"))
            return when(partner["hash"] == anchor["hash"], found)

        def partner_of(anchor: Column) -> Column:
            return get(
                by_hash,
                count_below(by_hash, _hash_position_struct(anchor["hash"], lit(0))),
            )

        return array_compact(
            transform(
                left,
                lambda ours: let(partner_of(ours), lambda other: match(ours, other)),
            )
        )

    def chained(found: Column) -> Column:
        def chain_ends(side: int) -> Column:
            def stands_apart(match: Column, at: Column) -> Column:
                beside = get(found, at + side)
                joined = (beside["offset"] == match["offset"]) & (
                    F.abs(beside["position"] - match["position"]) <= k
                )
                return ~coalesce(joined, lit(False))

            return F.filter(found, stands_apart)

        def passage(first: Column, last: Column) -> Column:
            start = first["position"]
            length = last["position"] + k - first["position"]
            right_start = start + first["offset"]
            return struct(
                start.alias("left_start"),
                right_start.alias("right_start"),
                length.alias("length"),
            )

        return zip_with(chain_ends(-1), chain_ends(1), passage)

    by_hash = sort_array(
        transform(
            right,
            lambda anchor: _hash_position_struct(anchor["hash"], anchor["position"]),
        )
    )
    return let(let(by_hash, matches), chained)


def _closed_syncmers(substrings: Column, k: int, s: int) -> Column:
    """The anchors, given the hash of the substring of ``s`` symbols at each position."""
    last = k - s

    def is_closed(at: Column) -> Column:
        inner = [substrings[at + step] for step in range(1, last)] or [substrings[at]]
        return least(substrings[at], substrings[at + last]) <= (
            least(*inner) if len(inner) > 1 else inner[0]
        )

    def anchor(at: Column) -> Column:
        # These substrings cover the k-mer between them.
        return _anchor_struct(
            at,
            xxhash64(*(substrings[at + step] for step in (*range(0, last, s), last))),
        )

    return transform(F.filter(_window_starts(substrings, last + 1), is_closed), anchor)


def _window_starts(values: Column, width: int) -> Column:
    return when(
        size(values) >= width, sequence(lit(0), size(values) - width)
    ).otherwise(array())


def _anchor_struct(position: Column, hashed: Column) -> Column:
    return struct(position.alias("position"), hashed.alias("hash"))


def _hash_position_struct(hashed: Column, position: Column) -> Column:
    return struct(hashed.alias("hash"), position.alias("position"))


def _build_anchor_links(anchors: Column) -> Column:
    def link(anchor: Column, at: Column) -> Column:
        before = get(anchors, at - 1)
        return xxhash64(
            anchor["hash"], before["hash"], anchor["position"] - before["position"]
        )

    def with_repeats_numbered(links: Column) -> Column:
        def numbered(value: Column, at: Column) -> Column:
            is_repeat = value == get(links, at - 1)
            return when(
                is_repeat, xxhash64(value, at - count_below(links, value))
            ).otherwise(value)

        return transform(links, numbered)

    return let(sort_array(transform(anchors, link)), with_repeats_numbered)
