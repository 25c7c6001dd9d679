"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import regex

from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from threadloom.llm import queries
from threadloom.llm.person_names import NAME_POOLS
from threadloom.llm.surrogates import replace_personal_data


def collect_pseudonymized_rows(spark, texts, secret="test key", **options):
    return sorted(
        replace_personal_data(
            make_documents_df(spark, texts), secret, **options
        ).collect()
    )


def extract_surrogates(row):
    return [row.text[span.start : span.end] for span in row.surrogates]


def shape(text):
    return regex.sub(
        r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", re.sub(r"\d", "9", text))
    )


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def test_surrogates_preserve_type_and_format(spark):
    originals = [
        ("email", "Kim.Roe85@mail6.example.com"),
        ("email", "почта@пример.рф"),
        ("phone", "+1 (807) 555-6237"),
        ("phone", "+49 30 1234567"),
        ("card", "4111 1111 1111 1111"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ssn", "000-12-3456"),
        ("ipv4", "192.0.2.17"),
        ("ipv6", "2001:db8::8a2e:370:7334"),
    ]
    (row,) = collect_pseudonymized_rows(
        spark, ["😀 " + " ".join(value for _, value in originals) + "."]
    )
    surrogates = extract_surrogates(row)
    assert row.text == "😀 " + " ".join(surrogates) + "." and row.n_entities == len(
        originals
    )
    assert [span.kind for span in row.surrogates] == [kind for kind, _ in originals]
    assert not any(value in row.text for _, value in originals)
    assert list(map(shape, surrogates[:7])) == [
        shape(value) for _, value in originals[:7]
    ]
    assert surrogates[0].endswith(".com") and regex.fullmatch(
        r"[\p{Cyrillic}@.]+", surrogates[1]
    )
    assert (
        surrogates[2].startswith("+1 ")
        and surrogates[3].startswith("+49 ")
        and surrogates[4][0] == "4"
        and passes_luhn(surrogates[4])
    )
    iban = surrogates[5].replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert [ipaddress.ip_address(address).version for address in surrogates[7:]] == [
        4,
        6,
    ]


def test_replaces_card_number_with_invalid_checksum(spark):
    valid, invalid = (
        row.text
        for row in collect_pseudonymized_rows(
            spark, ["4111111111111111", "4111111111111112"]
        )
    )
    assert (
        passes_luhn(valid)
        and not passes_luhn(invalid)
        and "11111111" not in valid + invalid
    )


def test_detects_numbers_in_text_without_spaces(spark):
    (row,) = collect_pseudonymized_rows(
        spark, ["汉" * 100_000 + "卡号4111111111111111地址192.0.2.17。"]
    )
    assert [span.kind for span in row.surrogates] == ["card", "ipv4"]


def test_surrogate_names_preserve_gender_and_script(spark):
    texts = [
        "Anna Smith",
        "Peter Quill",
        "Ольга Петрова",
        "Νίκος Παππάς",
        "Mrs. Xanthe Roe",
        "Herr Dr. Ulf Roe",
    ]
    surrogates = [
        extract_surrogates(row) for row in collect_pseudonymized_rows(spark, texts)
    ]
    pools = [
        "Latin female",
        "Latin male",
        "Cyrillic female",
        "Greek male",
        "Latin female",
        "Latin male",
    ]
    assert all(
        given_name in NAME_POOLS[pool]
        for (given_name, _), pool in zip(surrogates, pools, strict=True)
    )
    assert not any(
        name in text.split() for text, names in zip(texts, surrogates) for name in names
    )
    assert (
        surrogates[0][1] in NAME_POOLS["Latin family"]
        and surrogates[4][1] == surrogates[5][1]
    )
    assert regex.fullmatch(r"\p{Cyrillic}+ова", surrogates[2][1]) and regex.fullmatch(
        r"\p{Greek}+άς", surrogates[3][1]
    )


def test_surrogates_are_consistent_within_and_across_documents(spark):
    first, second, third = collect_pseudonymized_rows(
        spark,
        [
            "Quill met Laura Quill. Then Laura, or Ms. Quill, signed as QUILL.",
            "kim@example.com +1 (807) 555-6237 4111111111111111 +49 30 1234567",
            "KIM@EXAMPLE.COM, 807.555.6237, 4111-1111-1111-1111, 030 1234567",
        ],
    )
    surname, given_name = extract_surrogates(first)[:2]
    assert (
        first.text
        == f"{surname} met {given_name} {surname}. Then {given_name}, or Ms. {surname}, signed as {surname.upper()}."
    )
    suffixes = [
        [re.sub(r"\W", "", mention).lower()[-9:] for mention in extract_surrogates(row)]
        for row in (second, third)
    ]
    assert suffixes[0] == suffixes[1] and len(suffixes[0]) == 4


def test_surrogates_are_deterministic_per_secret(spark):
    texts = [
        collect_pseudonymized_rows(spark, ["kim@example.com"], secret)[0].text
        for secret in ("one", "one", "two")
    ]
    assert texts[0] == texts[1] != texts[2]


def test_distinct_entities_get_distinct_surrogates_across_documents(spark):
    originals = [f"000-00-{serial:04d}" for serial in range(2000)]
    assert len(
        {row.text for row in collect_pseudonymized_rows(spark, originals)}
    ) == len(originals)


def test_regenerates_surrogates_on_collision(spark):
    # Only 100 addresses have this format, so with 30 in a document many initial candidates collide with an original.
    addresses = [f"{i // 10}@{i % 10}.example" for i in range(100)]
    female_names = [f"{name} Quill" for name in NAME_POOLS["Latin female"]]
    subset_row, all_addresses_row, names_row = collect_pseudonymized_rows(
        spark, [" ".join(addresses[:30]), " ".join(addresses), ", ".join(female_names)]
    )
    assert len(set(extract_surrogates(subset_row))) == 30 and not set(
        extract_surrogates(subset_row)
    ) & set(addresses[:30])
    assert (
        sorted(extract_surrogates(all_addresses_row))
        == addresses
        != extract_surrogates(all_addresses_row)
    )
    assert len(set(extract_surrogates(names_row))) == len(female_names) + 1 and not set(
        extract_surrogates(names_row)
    ) & set(NAME_POOLS["Latin female"])


def test_texts_without_pii_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Licensed under the Apache License, Version 2.0. See 1.2.3.4.5 or 999.1.1.1 on 2020-01-02 at 12:30:45.",
        "Order 41111111111112 of 01-02-2020 cost 1 000 000 in New York; std::vector, DE00 1234 5678 9012.",
        "a" * 300_000 + " 1 " + "a." * 100_000 + "+" * 100_000,
    ]
    actual = [
        (row.text, row.n_entities, row.surrogates)
        for row in collect_pseudonymized_rows(spark, texts)
    ]
    assert actual == [(text, 0, []) for text in texts]


def test_replaces_pii_at_end_of_very_long_text(spark):
    addresses = [f"10.0.{i // 256}.{i % 256}" for i in range(3000)]
    (row,) = collect_pseudonymized_rows(
        spark, [f"{generate_prose(100_000)} Ask Mary Quill: {' '.join(addresses)}"]
    )
    assert (
        row.text.startswith(generate_prose(100_000))
        and row.n_entities == len(set(extract_surrogates(row))) == 3002
    )
    assert not set(extract_surrogates(row)) & set(addresses)


def test_query_replaces_all_pii_and_preserves_other_text(spark, corpus_dir, corpus):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    result = queries.surrogate_texts(spark, corpus_dir).collect()
    assert len(result) == len(corpus) and any(row.n_entities for row in result)
    for row in result:
        assert not any(
            value in row.text for value in pii_pattern.findall(corpus[row.doc_id])
        )
        assert pii_pattern.split(row.text) == pii_pattern.split(corpus[row.doc_id])
