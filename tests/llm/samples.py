"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "it's  I'LL we've\n\n\ntabs\t\tand   runs   ",
    "ÀÉÎ Straße İstanbul ΣΊΣΥΦΟΣ K",
    "汉字没有空格。ひらがな 😀👩‍👩‍👧 e\u0301 \U0001d518",
    "nul\x00 \x1c!\x1f \x85 \xa0 \u2028 \u3000 \ufeff ▁ Ȁȁ",
    "a <|endoftext|>  <|endoftext|>b <unk> </s>",
    "1234567890 3.14 ½ ٣٤",
]


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "an be co da el fi go hu in jo ka le mi no or pa qu ri sa te".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_documents_df(spark, texts) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with ``doc_id`` starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
