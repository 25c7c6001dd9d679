"""Detection of personal data (PII) and normalisation of each entity to a canonical form."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    conv,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)

from threadloom.llm.arrays import split_characters, let
from threadloom.llm.person_names import (
    CAPITALISED_WORD_PATTERN,
    NamePools,
    find_person,
    select_name_pool,
)

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"\p{XDigit}{1,4}"

# Stops a variable-length phone number from consuming a following card or social security number.
_NO_CARD_OR_SSN_LOOKAHEAD = r"(?! \d{4}(?:[ -]?\d{4}){3}| \d{3}-\d{2}-\d{4})"

# Tried in this order at each position. Phone formats: North American, international, and national with trunk prefix 0.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,20}\p{L}{2,}+",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.?\d)",
    "ipv6": rf"(?:(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?=[a-fA-F]{{0,3}}\d)(?:{_HEXTET_PATTERN}:){{1,6}}(?::{_HEXTET_PATTERN}){{1,6}})(?!\w)",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?![A-Z]{3})[A-Z0-9]{4}){1,6}(?: ?\d[A-Z0-9]{0,2})?(?![A-Z0-9])",
    "card": r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?!-?\d)",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
        rf"|\+[1-9](?:{_NO_CARD_OR_SSN_LOOKAHEAD}[ ()-]{{0,2}}\d){{7,14}}(?!\.?\d)"
        rf"|(?:0\d{{1,4}}|\(0\d{{1,4}}\))[ /]\d(?:{_NO_CARD_OR_SSN_LOOKAHEAD} ?\d){{5,8}}(?!\.?\d)"
    ),
}

# Entity kinds that may be written with or without separators.
NUMERIC_KINDS = ("iban", "card", "ssn", "phone")

# Cheap prefilter: every pattern requires at least one of these characters.
STRUCTURED_HINT_PATTERN = "[0-9@:]"

# An entity cannot start inside a word or number. Caseless scripts are exempt because they often have no spaces.
_WORD_START_PATTERN = r"(?:(?<![\p{Ll}\p{Lu}\p{N}])|(?=[+(]))"
_NOT_PLAIN_WORD_LOOKAHEAD = r"(?![\p{Ll}\p{Lu}]*+[.,]?(?:\s|\z))"

STRUCTURED_PII_PATTERN = (
    f"{_WORD_START_PATTERN}{_NOT_PLAIN_WORD_LOOKAHEAD}(?:{'|'.join(PATTERNS.values())})"
)
STRUCTURED_PII_OR_NAME_PATTERN = f"{STRUCTURED_PII_PATTERN}|{CAPITALISED_WORD_PATTERN}"

# Matches a country code (its leading digits determine its length) and a trunk prefix.
_DIALLING_PREFIX_PATTERN = r"^(?:\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|1(?=\d{10}$))?0?"


def resolve_entity(mention: Column, people: Column, pools: NamePools) -> Column:
    """Resolve a match to a ``(kind, value, pool)`` entity, or null if it is a false positive.

    ``value`` is normalised for case, separators and dialling prefixes. IBANs and card numbers must pass their
    checksums, except for standard 16-digit cards, since a mistyped number still leaks the real one. A capitalised
    word must appear in the document's ``people``. Only names can have a ``pool``.
    """

    def resolve_structured(kind: Column) -> Column:
        compact = regexp_replace(mention, "[^0-9A-Z+]", "")
        value = (
            when(kind == "phone", regexp_replace(compact, _DIALLING_PREFIX_PATTERN, ""))
            .when(kind.isin(*NUMERIC_KINDS), compact)
            .when(kind == "ipv4", regexp_replace(mention, r"\b0+(?=\d)", ""))
            .otherwise(mention)
        )
        is_valid = (
            when(
                kind == "card",
                (length(compact) == 16)
                | compact.rlike("^[2-6]") & (luhn_remainder(compact) == 0),
            )
            .when(kind == "iban", iban_remainder(compact) == 1)
            .otherwise(kind.isNotNull())
        )
        return when(is_valid, _make_entity(kind, lower(value), lit("")))

    def resolve_name(person: Column) -> Column:
        return when(
            person.isNotNull(),
            _make_entity(lit("name"), person["name"], select_name_pool(person, pools)),
        )

    name_entity = let(
        let(lower(mention), lambda word: find_person(people, word)), resolve_name
    )
    kinds = (
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
    )
    return when(
        mention.rlike(STRUCTURED_HINT_PATTERN),
        let(coalesce(*kinds), resolve_structured),
    ).otherwise(name_entity)


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum remainder, which is 0 for a valid card number."""

    def luhn_term(character: Column, i: Column) -> Column:
        value = character.cast("int") * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split_characters(reverse(digits)), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 remainder of an IBAN without separators, which is 1 if it is valid."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(
        split_characters(regexp_replace(iban, "^(....)(.*)", "$2$1")),
        lit(0),
        update_remainder,
    )


def _make_entity(kind: Column, value: Column, pool: Column) -> Column:
    return struct(kind.alias("kind"), value.alias("value"), pool.alias("pool"))
