"""Pseudonymise personal data with keyed surrogates that preserve type, gender, script and format.

Each surrogate is a keyed permutation of the entity's value, so it is consistent across documents and unique
per entity without a lookup table, shuffle or Python UDF. Collisions are then resolved per document: a
surrogate that equals an original value or another surrogate in that document is regenerated.
"""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    exists,
    format_string,
    get,
    least,
    length,
    lit,
    lower,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from threadloom.llm import personal_data
from threadloom.llm.arrays import (
    split_characters,
    collection_literal,
    count_below,
    let,
    prefix_scan,
)
from threadloom.llm.columns import sanitize_text, with_struct_fields
from threadloom.llm.keyed_permutation import permute_digits, permute_text
from threadloom.llm.person_names import NAME_POOLS, NamePools, extract_person_names
from threadloom.llm.personal_data import iban_remainder, luhn_remainder

# After this many collisions, fall back from the name pool to permuting the name's characters.
_POOL_ATTEMPTS = 8
_LAST_ATTEMPT = 24

# Name suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = "ова|ева|ина|ская|ский|ович|евич|овна|евна|ов|ев|ин|[ая]|[οηαόήά]ς|ου|[αη]|ová|sk[ai]|[ao]"

# Capture groups per entity kind: preserved prefix, part to permute, preserved suffix.
_FORMAT_PATTERNS = {
    "email": r"()(.*)(\..*)",
    "iban": "(..)..(.*)()",
    "card": "(.)(.*).()",
    "phone": "(.)(.*)()",
    "ssn": "()(.*)()",
    "name": f"()(.{{2,}}?)({_GENDERED_SUFFIX_PATTERN}|)",
}

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def replace_personal_data(
    documents: DataFrame,
    secret: str,
    *,
    text: str = "text",
    name_pools: NamePools = NAME_POOLS,
) -> DataFrame:
    """Pseudonymise ``text`` and add ``n_entities`` and ``surrogates``, an array of ``(start, end, kind)`` spans.

    Replaces e-mail and IP addresses, phone, card, IBAN and social security numbers, and person names.
    Once a name is detected, its standalone mentions are replaced too. Mentions that differ only in case,
    separators or dialling prefix share a surrogate, formatted to match each mention. Valid checksums stay
    valid. Names are drawn from the pool for their script and gender, or otherwise preserve their script,
    vowel pattern and gendered suffix. Offsets are in code points of the output text.

    Anyone with ``secret``, or its digest from the query plan, can reverse the replacement. A collision changes
    the surrogate in that document only. If no collision-free value is found, the document's surrogates remain
    distinct but may equal an original value. Null texts and texts without personal data are unchanged.
    A given name detected only by its title is hashed into the pool for that gender, so it may share a
    surrogate with a name in another document.

    Texts are never truncated. Empty texts and empty DataFrames stay empty, and duplicate rows get the same
    surrogates. Existing ``n_entities`` and ``surrogates`` columns are overwritten.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()

    def rewrite_text(clean_text: Column, person_names: Column) -> Column:
        def apply_pii_pattern(regex_fn) -> Column:
            with_names = when(
                size(person_names) > 0,
                regex_fn(clean_text, lit(personal_data.STRUCTURED_PII_OR_NAME_PATTERN)),
            )
            return with_names.when(
                clean_text.rlike(personal_data.STRUCTURED_HINT_PATTERN),
                regex_fn(clean_text, lit(personal_data.STRUCTURED_PII_PATTERN)),
            )

        def replace_entities(mentions: Column, entities: Column) -> Column:
            replaced = _replace_mentions(
                apply_pii_pattern(split), mentions, entities, key, name_pools, text
            )
            unchanged = _build_result_struct(
                text, col(text), lit(0), array().cast(_SPANS_TYPE)
            )
            return when(
                exists(entities, lambda entity: entity.isNotNull()), replaced
            ).otherwise(unchanged)

        def resolve_and_replace(mentions: Column) -> Column:
            entities = transform(
                mentions,
                lambda mention: personal_data.resolve_entity(
                    mention, person_names, name_pools
                ),
            )
            return let(entities, lambda resolved: replace_entities(mentions, resolved))

        return let(
            apply_pii_pattern(
                lambda column, pattern: regexp_extract_all(column, pattern, 0)
            ),
            resolve_and_replace,
        )

    def pseudonymise(clean_text: Column) -> Column:
        return let(
            extract_person_names(clean_text, name_pools),
            lambda person_names: rewrite_text(clean_text, person_names),
        )

    return with_struct_fields(documents, let(sanitize_text(text), pseudonymise))


def _replace_mentions(
    gaps: Column,
    mentions: Column,
    entities: Column,
    key: str,
    pools: NamePools,
    text_col: str,
) -> Column:
    """Build the result struct by interleaving ``gaps`` and ``mentions``, replacing mentions that have an entity."""

    def build_replacements(distinct_entities: Column, surrogates: Column) -> Column:
        def replace_mention(mention: Column, entity: Column) -> Column:
            surrogate = surrogates[count_below(distinct_entities, entity)]
            formatted = let(
                surrogate, lambda value: _match_format(mention, value, entity["kind"])
            )
            return when(entity.isNull(), mention).otherwise(formatted)

        return zip_with(mentions, entities, replace_mention)

    def assemble_result(distinct_entities: Column, replacements: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            kind = get(entities, index)["kind"]
            start = end - length(get(replacements, index))
            return when(
                kind.isNotNull(),
                struct(start.alias("start"), end.alias("end"), kind.alias("kind")),
            )

        def join_segments(segments: Column) -> Column:
            spans = transform(
                prefix_scan(transform(segments, lambda segment: length(segment))),
                build_span,
            )
            spans = F.filter(spans, lambda span: span.isNotNull())
            return _build_result_struct(
                text_col, array_join(segments, ""), size(distinct_entities), spans
            )

        return let(
            zip_with(
                gaps, replacements, lambda gap, mention: concat_ws("", gap, mention)
            ),
            join_segments,
        )

    def apply_surrogates(distinct_entities: Column) -> Column:
        replacements = let(
            _assign_unique_surrogates(distinct_entities, key, pools),
            lambda surrogates: build_replacements(distinct_entities, surrogates),
        )
        return let(
            replacements, lambda values: assemble_result(distinct_entities, values)
        )

    def deduplicate_entities(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entity, index: entity.isNotNull()
            & ~entity.eqNullSafe(get(ordered, index - 1)),
        )

    return let(let(sort_array(entities), deduplicate_entities), apply_surrogates)


def _assign_unique_surrogates(entities: Column, key: str, pools: NamePools) -> Column:
    """Assign a surrogate to each entity in a document, retrying on collisions with originals or other surrogates."""

    def assign_pending(assigned: Column, attempt: Column) -> Column:
        # Each attempt uses a single permutation, so regenerating all values on the last one keeps them distinct.
        is_last_attempt = attempt == _LAST_ATTEMPT

        def propose_candidate(entity: Column, value: Column) -> Column:
            return when(
                value.isNull() | is_last_attempt,
                _generate_candidate(entity, attempt, key, pools),
            ).otherwise(value)

        def validate_candidates(candidates: Column) -> Column:
            def reject_collisions(collisions: Column) -> Column:
                def accept_or_null(value: Column, previous: Column) -> Column:
                    return when(
                        is_last_attempt
                        | previous.isNotNull()
                        | ~array_contains(collisions, value),
                        value,
                    )

                return zip_with(candidates, assigned, accept_or_null)

            return let(
                let(
                    sort_array(concat(entities["value"], candidates)), _find_duplicates
                ),
                reject_collisions,
            )

        has_pending = exists(assigned, lambda value: value.isNull())
        return when(
            has_pending,
            let(zip_with(entities, assigned, propose_candidate), validate_candidates),
        ).otherwise(assigned)

    initial_assignments = array_repeat(lit(None).cast("string"), size(entities))
    return aggregate(
        sequence(lit(0), lit(_LAST_ATTEMPT)), initial_assignments, assign_pending
    )


def _find_duplicates(ordered: Column) -> Column:
    return F.filter(ordered, lambda value, index: value == get(ordered, index - 1))


def _generate_candidate(
    entity: Column, attempt: Column, key: str, pools: NamePools
) -> Column:
    """Generate an entity's candidate surrogate for the given attempt."""
    kind, value = entity["kind"], entity["value"]
    attempt_key = concat_ws(",", lit(key), kind, attempt.cast("string"))

    def extract_group(group: int) -> Column:
        patterns = _FORMAT_PATTERNS.items()
        return coalesce(
            *(
                when(kind == pattern_kind, regexp_extract(value, f"^{pattern}$", group))
                for pattern_kind, pattern in patterns
            )
        )

    def add_checksum(permuted: Column) -> Column:
        card_check_digit = pmod(
            luhn_remainder(value) - luhn_remainder(concat(permuted, lit("0"))), 10
        )
        iban_check_digits = 98 - iban_remainder(overlay(permuted, lit("00"), 3, 0))
        return (
            when(kind == "card", concat(permuted, card_check_digit.cast("string")))
            .when(
                kind == "iban",
                overlay(permuted, format_string("%02d", iban_check_digits), 3, 0),
            )
            .otherwise(permuted)
        )

    return (
        when(
            (entity["pool"] != "") & (attempt < _POOL_ATTEMPTS),
            _pick_name_from_pool(entity, attempt, key, pools),
        )
        .when(kind == "ipv4", _generate_ip_address(value, ".", 10, 2**8, attempt_key))
        .when(kind == "ipv6", _generate_ip_address(value, ":", 16, 2**16, attempt_key))
        .otherwise(
            let(
                concat(
                    extract_group(1),
                    permute_text(extract_group(2), attempt_key),
                    extract_group(3),
                ),
                add_checksum,
            )
        )
    )


def _pick_name_from_pool(
    entity: Column, attempt: Column, key: str, pools: NamePools
) -> Column:
    """Pick the next name in the pool's keyed order. Names outside the pool are hashed to a starting position."""

    def sort_by_hmac(names) -> list[str]:
        return sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )

    shuffled_pools = collection_literal(
        {pool: sort_by_hmac(names) for pool, names in pools.items()},
        "map<string, array<string>>",
    )
    names = shuffled_pools[entity["pool"]]
    name = entity["value"]
    position = array_position(names, name)
    position = when(position > 0, position).otherwise(
        crc32(sha2(concat(lit(key), name), 256))
    )
    return names[((position + attempt) % size(names)).cast("int")]


def _generate_ip_address(
    value: Column, separator: str, base: int, radix: int, key: Column
) -> Column:
    """Generate an IP address with the same number of groups. Empty groups in a compressed address stay empty."""

    def permute_groups(groups: Column) -> Column:
        numbers = transform(
            groups, lambda group: conv(concat(lit("0"), group), base, 10).cast("int")
        )
        radices = transform(groups, lambda group: when(group == "", 1).otherwise(radix))

        def format_group(group: Column, number: Column) -> Column:
            return when(group == "", "").otherwise(
                lower(conv(number.cast("string"), 10, base))
            )

        return array_join(
            zip_with(groups, permute_digits(numbers, radices, key), format_group),
            separator,
        )

    return let(split(value, f"[{separator}]"), permute_groups)


def _match_format(mention: Column, value: Column, kind: Column) -> Column:
    """Format a surrogate to match its mention: separators and prefix for numeric kinds, letter case otherwise."""

    def substitute_character(character: Column, index: Column) -> Column:
        offset_from_end = regexp_count(substr(mention, index + 1), lit("[0-9A-Z]"))
        should_replace = character.rlike("[0-9A-Z]") & (
            offset_from_end <= length(value)
        )
        return when(
            should_replace, upper(substring(value, -offset_from_end, 1))
        ).otherwise(character)

    def match_case(template: Column) -> Column:
        def match_character_case(character: Column, index: Column) -> Column:
            is_uppercase = template[least(index, size(template) - 1)].rlike(r"\p{Lu}")
            return when(is_uppercase, upper(character)).otherwise(character)

        return transform(split_characters(value), match_character_case)

    def apply_format(template: Column) -> Column:
        return when(
            kind.isin(*personal_data.NUMERIC_KINDS),
            transform(template, substitute_character),
        ).otherwise(match_case(template))

    return array_join(let(split_characters(mention), apply_format), "")


def _build_result_struct(
    text_col: str, text: Column, n_entities: Column, spans: Column
) -> Column:
    return struct(
        text.alias(text_col), n_entities.alias("n_entities"), spans.alias("surrogates")
    )
