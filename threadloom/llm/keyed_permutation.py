"""Keyed one-to-one replacement of strings by others of the same shape, in built-in expressions.

A Feistel network on mixed-radix digits is a permutation whatever its hash is, so two different strings
never get the same replacement under one key, on any executor and without any table.
"""

from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    decode,
    get,
    instr,
    lit,
    lpad,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from threadloom.llm.arrays import split_characters, collection_literal, let

# A character is replaced by one of its own group: digits, and the vowels and consonants of three scripts.
_ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çćčďłñńňřśšťźżž",
    "аеёиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

# Further groups, by first and last letter: Hebrew, Arabic, Devanagari, Thai, hiragana, katakana, Han, Hangul.
_LETTER_RANGES = ("את", "ءغ", "في", "कह", "กฮ", "ぁん", "ァン", "一龥", "가힣")

# Any other letter or digit stays within its aligned run of this many code points, which are of one script.
_CODE_POINT_BLOCK_SIZE = 16

_FEISTEL_ROUNDS = 10


def permute_digits(digits: Column, radices: Column, key: Column) -> Column:
    """Other digits below the same ``radices``. Each pass shifts every second digit by a hash of the others."""

    def shift_half(bounds: Column, current: Column, number: Column) -> Column:
        def shifted(seed: Column) -> Column:
            def shift(digit: Column, at: Column) -> Column:
                moved = (digit + pmod(xxhash64(seed, at), bounds[at])) % bounds[at]
                return when(at % 2 == number % 2, moved.cast("int")).otherwise(digit)

            return transform(current, shift)

        resting = F.filter(current, lambda _, at: at % 2 != number % 2).cast(
            "array<string>"
        )
        return let(
            sha2(concat_ws(",", key, number.cast("string"), resting), 256), shifted
        )

    passes = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    return let(
        radices,
        lambda bounds: aggregate(
            passes, digits, lambda now, number: shift_half(bounds, now, number)
        ),
    )


def permute_text(lower_case: Column, key: Column) -> Column:
    """A text with a digit for each digit, a like letter of the same script for each letter, and the same symbols."""
    listed = lit("".join(_ALPHABETS))
    # Listed characters get negative codes, so that each alphabet is a range of codes as well.
    ends = accumulate(map(len, _ALPHABETS))
    ranges = [[-end, len(alphabet)] for alphabet, end in zip(_ALPHABETS, ends)]
    ranges += [
        [ord(first), ord(last) - ord(first) + 1] for first, last in _LETTER_RANGES
    ]

    def placed(character: Column) -> Column:
        def in_group(code: Column) -> Column:
            holding = F.filter(
                collection_literal(ranges, "array<array<int>>"),
                lambda it: code.between(it[0], it[0] + it[1] - 1),
            )
            width = when(
                character.rlike(r"[\p{L}\p{N}&&[^\x00-\xFF]]"), _CODE_POINT_BLOCK_SIZE
            ).otherwise(1)
            group = coalesce(get(holding, 0), array(code - code % width, width))
            return let(group, lambda it: _make_symbol(it[0], it[1], code - it[0]))

        place = instr(listed, character)
        return let(when(place > 0, -place).otherwise(F.ascii(character)), in_group)

    def written(code: Column) -> Column:
        by_code_point = decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
        return when(code < 0, substring(listed, -code, 1)).otherwise(by_code_point)

    def permuted(symbols: Column) -> Column:
        shaped_key = concat_ws(",", key, xxhash64(symbols["first"]).cast("string"))
        digits = permute_digits(symbols["digit"], symbols["radix"], shaped_key)
        return array_join(
            zip_with(
                symbols["first"], digits, lambda first, digit: written(first + digit)
            ),
            "",
        )

    return let(transform(split_characters(lower_case), placed), permuted)


def _make_symbol(first: Column, radix: Column, digit: Column) -> Column:
    return struct(first.alias("first"), radix.alias("radix"), digit.alias("digit"))
