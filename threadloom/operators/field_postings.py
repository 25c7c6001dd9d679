"""Inverted index postings for every top-level field of raw JSON records, with no fixed schema.

Strings are tokenized. A number or boolean is indexed as a single term, using its original JSON text. Nulls,
arrays and objects are not indexed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    explode,
    flatten,
    lit,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType

from threadloom.functions.json_text import is_json_number, with_json_scalars
from threadloom.functions.text import tokenize
from threadloom.operators.postings import build_posting_blocks
from threadloom.schema import string_schema

BLOCK_SCHEMA = string_schema("field", "term").add(
    "postings", ArrayType(string_schema("doc_id").add("tf", IntegerType()))
)

# Delimits term and field in the composite index key. Terms never contain it, but field names may.
_SEPARATOR = " "


def build_field_posting_blocks(records: DataFrame) -> DataFrame:
    """Build ``BLOCK_SCHEMA`` posting blocks from valid ``(id, line_text)`` records, which must be unique on ``id``.

    No shuffle is performed. Each block covers one batch of records, so a value common to all records produces
    many small blocks.
    """
    parsed = with_json_scalars(records, "scalars", col("line_text"))
    keys = flatten(transform("scalars", _posting_keys))
    blocks = build_posting_blocks(
        parsed.select("id", keys.alias("terms"), lit(0).alias("doc_length"))
    )
    key_parts = split("term", _SEPARATOR, 2)
    postings = arrays_zip("postings.id", "postings.tf").cast(
        BLOCK_SCHEMA["postings"].dataType
    )
    return blocks.select(
        key_parts[1].alias("field"),
        key_parts[0].alias("term"),
        postings.alias("postings"),
    )


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Tokenize ``(field, text)`` rows into distinct ``(field, term)`` rows. Numeric text like ``-1.5`` is one term."""
    terms = when(is_json_number(col("text")), array("text")).otherwise(tokenize("text"))
    return queries.select("field", explode(terms).alias("term")).distinct()


def _posting_keys(scalar: Column) -> Column:
    terms = when(scalar["is_string"], tokenize(scalar["value"])).otherwise(
        array(scalar["value"])
    )
    return transform(terms, lambda term: concat(term, lit(_SEPARATOR), scalar["key"]))
