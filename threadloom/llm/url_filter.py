"""Classify URLs by the longest matching rule, falling back to a weighted vocabulary.

A single Aho-Corasick automaton holds all terms, so each URL is scanned once regardless of vocabulary size.
Rules are indexed by domain, so a long blocklist costs no more per URL than a short one. The vocabulary and
rules are both shipped in the task closure.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate
from pyspark.sql.pandas.types import from_arrow_type

from threadloom.llm.columns import sanitize_text, with_struct_fields

_VERDICT_TYPE = pa.struct(
    dict.fromkeys(("host", "path", "rule", "verdict"), pa.string())
    | {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "soft_weight": pa.float64()}
)


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms and thresholds.

    A URL is blocked by any ``strict`` term, or by at least ``min_soft_hits`` distinct ``soft`` terms with a
    total weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_hits: int = 2
    min_soft_weight: float = 1.5


# Terms typical of adult, gambling, drug, piracy and spam sites. Terms also common elsewhere get half weight.
DEFAULT_BLOCKLIST_VOCABULARY = UrlVocabulary(
    strict="porn porno pornography xxx hentai camgirl camgirls sexcam viagra cialis warez keygen".split(),
    soft={
        **dict.fromkeys(
            "adult escort escorts nude nudes sex sexy nsfw hookup".split(), 1.0
        ),
        **dict.fromkeys(
            "bet bets betting casino casinos gambling jackpot poker roulette slots".split(),
            1.0,
        ),
        **dict.fromkeys(
            "pills steroids payday replica torrent cracked spam ads adserver popunder".split(),
            1.0,
        ),
        **dict.fromkeys(
            "bonus buy cash cheap click dating discount farm free girls hot".split(),
            0.5,
        ),
        **dict.fromkeys(
            "loan loans online pharmacy prize track tracker webcam win x".split(), 0.5
        ),
    },
)


def classify_urls(
    pages: DataFrame,
    *,
    url: str = "url",
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = DEFAULT_BLOCKLIST_VOCABULARY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits`` and ``soft_weight``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased. The path runs from there
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. ``rule`` is the host and path of the
    longest matching rule, with ties going to the first listed. If no rule matches, ``rule`` is null and the
    vocabulary determines the verdict.

    Hits are distinct terms matched case-insensitively anywhere in the percent-decoded URL, with no adjacent
    letter on either side: ``sex`` does not match in ``essex``. Null and empty URLs have no hits and are allowed.

    URLs are never truncated. Duplicate rows are preserved, existing output columns are overwritten, and an
    empty DataFrame stays empty.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict must be allow or block")
    rule_index = _HostRuleIndex(rules)

    @arrow_udf(from_arrow_type(_VERDICT_TYPE))
    def classify_urls_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        automaton = _build_automaton(vocabulary)

        def classify_url(clean_url: str, host: str, path: str) -> tuple:
            strict_hits, soft_hits, soft_weight = _hits(automaton, clean_url)
            if rule := rule_index.longest(host, path):
                return (
                    host,
                    path,
                    rule.host + rule.path,
                    rule.verdict,
                    strict_hits,
                    soft_hits,
                    soft_weight,
                )
            is_blocked = strict_hits > 0 or (
                soft_hits >= vocabulary.min_soft_hits
                and soft_weight >= vocabulary.min_soft_weight
            )
            return (
                host,
                path,
                None,
                "block" if is_blocked else "allow",
                strict_hits,
                soft_hits,
                soft_weight,
            )

        for columns in batches:
            yield pa.array(
                map(classify_url, *(column.to_pylist() for column in columns)),
                _VERDICT_TYPE,
            )

    clean_url = sanitize_text(url)
    host = translate(
        regexp_extract(clean_url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return with_struct_fields(
        pages,
        classify_urls_udf(
            clean_url, host, regexp_extract(clean_url, "://[^/?#]*([^?#]*)", 1)
        ),
    )


class _HostRuleIndex:
    """Rules indexed by host, so a URL is only checked against rules for its host and parent domains."""

    def __init__(self, rules: Sequence[Rule]):
        self._ranked = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        self._ranks: dict[str, list[int]] = {}
        for rank, rule in enumerate(self._ranked):
            self._ranks.setdefault(rule.host, []).append(rank)
        self._most_labels = max(
            (host.count(".") + 1 for host in self._ranks), default=0
        )

    def longest(self, host: str, path: str) -> Rule | None:
        """Return the longest matching rule, or None. Ties go to the first rule listed."""
        labels = host.rsplit(".", self._most_labels)
        ranks = (
            rank
            for start in range(len(labels))
            for rank in self._ranks.get(".".join(labels[start:]), ())
        )
        best_rank = min(
            (rank for rank in ranks if path.startswith(self._ranked[rank].path)),
            default=None,
        )
        return None if best_rank is None else self._ranked[best_rank]


def _build_automaton(vocabulary: UrlVocabulary) -> ahocorasick.Automaton:
    """Build an automaton that reports ``(term, weight)`` for each match. Strict terms have a weight of None."""
    automaton = ahocorasick.Automaton()
    for term, weight in [
        *vocabulary.soft.items(),
        *((term, None) for term in vocabulary.strict),
    ]:
        automaton.add_word(term.casefold(), (term.casefold(), weight))
    automaton.make_automaton()
    return automaton


def _hits(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int, float]:
    padded = f" {unquote(url).casefold()} "
    weights = {
        term: weight
        for end_index, (term, weight) in (
            automaton.iter(padded) if len(automaton) else ()
        )
        if not (
            padded[end_index - len(term)].isalpha()
            or padded[end_index + 1 : end_index + 2].isalpha()
        )
    }
    soft_weights = [weight for weight in weights.values() if weight is not None]
    return len(weights) - len(soft_weights), len(soft_weights), float(sum(soft_weights))
