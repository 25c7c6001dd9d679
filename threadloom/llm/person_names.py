"""Recognising the names of people, with their script and gender, in built-in expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from threadloom.llm.arrays import collection_literal, count_below, let

NamePools = Mapping[str, Sequence[str]]

# Common names, under "<Unicode script> <female, male or family>". A name belongs to one pool only.
NAME_POOLS: NamePools = {
    "Latin female": (
        "Alice Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica "
        "Julia Laura Linda Lucía Margaret Maria María Marie Mary Monika Olivia Patricia Sarah Sophie Susan"
    ).split(),
    "Latin male": (
        "Andrew Antonio Carlos Charles Daniel David François Hans Jacques James Javier Jean John José Joseph Juan "
        "Jürgen Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    "Latin family": (
        "Becker Brown Davis Dubois Fischer García Johnson Jones López Martínez Miller Moreau Müller Rodríguez "
        "Schmidt Smith Taylor Weber Williams Wilson"
    ).split(),
    "Cyrillic female": "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    "Cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Greek female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    "Greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Forms of address, by the gender that they show.
TITLES = {
    "female": "Mrs Ms Miss Madam Frau Madame Mme Mlle Señora Sra Srta Госпожа госпожа Κυρία κυρία".split(),
    "male": "Mr Sir Herr Herrn Monsieur Señor Sr Господин господин Κύριος κύριος".split(),
    "unknown": "Dr Prof Professor".split(),
}

_NAME_PART_PATTERN = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"

# Any word that could be a name or a part of one.
CAPITALISED_WORD_PATTERN = (
    rf"(?<!\p{{L}})(?:{_NAME_PART_PATTERN}|\p{{Lu}}{{2,}}+)(?!\p{{L}})"
)


def extract_person_names(text: Column, pools: NamePools) -> Column:
    """The sorted ``(name, gender)`` of the name parts that a text introduces, in lower case.

    A person is introduced by a title before a capitalised word, or by a known given name before one. The
    gender is that of the title, for the first of several parts, and otherwise ``unknown``.
    """
    titles = [title for listed in TITLES.values() for title in listed]
    given_names = [
        name
        for pool, names in pools.items()
        if not pool.endswith("family")
        for name in names
    ]
    titled = rf"(?:{_regex_alternation(titles)}\.? ){{1,3}}+"
    given = _regex_alternation(given_names)
    further = rf"[ -](?:\p{{Lu}}\. |O')?{_NAME_PART_PATTERN}"
    # The look-arounds rule out nearly every position before the long lists are tried.
    initials = re.escape(
        "".join(
            sorted(
                {word[0] for word in (*titles, *given_names) if not word[0].isupper()}
            )
        )
    )
    before_capital = (
        rf"(?=[\p{{Lu}}{initials}])(?<!\p{{L}})(?=\p{{L}}++\.?[ -]\p{{Lu}})"
    )
    introduction = f"{before_capital}(?:{titled}(?:O')?{_NAME_PART_PATTERN}|{given}{further})(?:{further}){{0,2}}"

    def parts(found: Column) -> Column:
        gender = lit("unknown")
        for shown in ("female", "male"):
            gender = when(
                found.rlike(f"^{_regex_alternation(TITLES[shown])}[. ]"), shown
            ).otherwise(gender)

        def described(names: Column) -> Column:
            def part(name: Column, at: Column) -> Column:
                return _make_person(
                    lower(name),
                    when((at == 0) & (size(names) > 1), gender).otherwise("unknown"),
                )

            return transform(names, part)

        return let(
            regexp_extract_all(
                regexp_replace(found, f"^{titled}", ""), lit(_NAME_PART_PATTERN), 0
            ),
            described,
        )

    introduced = flatten(
        transform(regexp_extract_all(text, lit(introduction), 0), parts)
    )
    return sort_array(introduced)


def find_person(people: Column, name: Column) -> Column:
    """The entry of ``named_people`` for a lower-case name, one with a known gender if there is any, or null."""
    entry = get(people, count_below(people, _make_person(name, lit(""))))
    return let(entry, lambda found: when(found["name"] == name, found))


def select_name_pool(person: Column, pools: NamePools) -> Column:
    """The pool that holds a name, or else the one for its script and gender, or else the empty string."""
    listed = collection_literal(
        {name.lower(): pool for pool, names in pools.items() for name in names},
        "map<string, string>",
    )
    fitting = [
        when(
            (person["gender"] == gender) & person["name"].rlike(rf"^\p{{Is{script}}}"),
            f"{script} {gender}",
        )
        for script, gender in map(str.split, pools)
    ]
    return coalesce(try_element_at(listed, person["name"]), *fitting, lit(""))


def _make_person(name: Column, gender: Column) -> Column:
    return struct(name.alias("name"), gender.alias("gender"))


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"
