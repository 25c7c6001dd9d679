"""Strict JSON parsing with Spark's built-in parser.

By default ``from_json`` is permissive: it accepts single quotes and ``NaN``, and it stops after the
first value, so two records concatenated on one line would parse as one. This module wraps the input
in an envelope ending in a random sentinel that the input cannot forge. The sentinel is parsed as
the second and last element only if the input was exactly one complete object.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from threadloom.functions.evaluation import evaluate_once, without_codegen

_BODY_FIELD = "__envelope_body__"
_END_FIELD = "__envelope_end__"
_CORRUPT_RECORD_FIELD = "__envelope_fault__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}
_STRING_LITERAL_PATTERN = r'"((?:[^"\\]++|\\.)*+")'

# Starting at the end of the previous match, captures the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Matches values the parser may have reformatted: decimals, -0, overflows, and arrays or objects containing numbers.
_REFORMATTED_VALUE_PATTERN = r'\A(?:-?[0-9]++\.[0-9E-]++\z|0\z|"-?Infinity"\z|[\[{](?=.*[\]}]\z).*?(?:[0-9]|Infinity))'
_REFORMATTED_START_CODES = [ord(character) for character in '-0123456789"[{']


def with_json_object(
    df: DataFrame, alias: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` into column ``alias``, which is null unless the text is one JSON object matching ``schema``."""
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema, StructField(_END_FIELD, StringType())])
        if is_struct
        else schema
    )
    envelope_schema = (
        StructType()
        .add(_BODY_FIELD, ArrayType(element_schema))
        .add(_CORRUPT_RECORD_FIELD, StringType())
    )
    sentinel = uuid.uuid4().hex
    wrapped = concat(
        lit(f'{{"{_BODY_FIELD}":['), text, lit(f',{{"{_END_FIELD}":"{sentinel}"}}]}}')
    )

    parsed_df = df.withColumn(
        alias, evaluate_once(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS))
    )
    body = col(alias)[_BODY_FIELD]
    is_valid = (
        col(alias)[_CORRUPT_RECORD_FIELD].isNull()
        & (size(body) == 2)
        & (get(body, 1)[_END_FIELD] == sentinel)
    )
    value = get(body, 0)
    return parsed_df.withColumn(
        alias, when(is_valid, value.dropFields(_END_FIELD) if is_struct else value)
    )


def restore_number_format(value: Column, text: Column, key: str) -> Column:
    """Restore the original number formatting in a top-level value that was parsed into a string field.

    The parser reformats numbers, turning ``1420070400.0`` into ``1.4200704E9``. The text is reparsed only when
    a value looks reformatted, with each number quoted between two random markers.
    """
    start_marker = uuid.uuid4().hex
    end_marker = uuid.uuid4().hex
    quoted_text = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{start_marker}$2\\{end_marker}"'
    )
    marked_value = from_json(quoted_text, StructType().add(key, StringType()))[key]
    original_value = regexp_replace(
        marked_value, f'"?{start_marker}|{end_marker}"?', ""
    )
    restored = without_codegen(
        when(value.rlike(_REFORMATTED_VALUE_PATTERN), original_value).otherwise(value)
    )
    return when(F.ascii(value).isin(_REFORMATTED_START_CODES), restored).otherwise(
        value
    )


def with_json_kinds(df: DataFrame, alias: str, text: Column) -> DataFrame:
    """Add column ``alias`` with the ``(json_key, json_kind)`` of each top-level key, or null for a non-object.

    Duplicate keys appear once, with the JSON type of their last value.
    """
    return _with_json_entries(df, alias, _tag_strings(text)).withColumn(
        alias, transform(alias, _extract_key_and_kind)
    )


def with_json_scalars(df: DataFrame, alias: str, text: Column) -> DataFrame:
    """Add column ``alias`` with ``(key, value, is_string)`` for a valid object's top-level strings, numbers and booleans.

    Strings are unescaped and numbers keep their original formatting. Duplicate keys use their last value.
    """
    tagged_text = regexp_replace(_tag_strings(text), _NEXT_NUMBER_PATTERN, '$1"n$2"')
    scalars = F.filter(
        alias, lambda entry: ~left(entry["value"], lit(1)).isin("{", "[")
    )
    return _with_json_entries(df, alias, tagged_text).withColumn(
        alias, transform(scalars, _untag_entry)
    )


def is_json_number(text: Column) -> Column:
    """Check whether a string is exactly one JSON number."""
    return text.rlike(r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")


def _tag_strings(text: Column) -> Column:
    """Prefix every JSON string, including keys, with "s" so "17" and 17 stay distinct when parsed as strings."""
    return regexp_replace(text, _STRING_LITERAL_PATTERN, '"s$1')


def _with_json_entries(df: DataFrame, alias: str, text: Column) -> DataFrame:
    """Add column ``alias`` with the last ``(key, value)`` string pair per top-level key, or null for a non-object."""
    parsed_df = with_json_object(df, alias, text, MapType(StringType(), StringType()))
    keys = map_keys(alias)
    entries = map_entries(alias)
    last_entries = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    deduplicated = when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_entries
    )
    return parsed_df.withColumn(alias, deduplicated)


def _untag_entry(entry: Column) -> Column:
    value = entry["value"]
    return struct(
        substr(entry["key"], lit(2)).alias("key"),
        when(value.isin("true", "false"), value)
        .otherwise(substr(value, lit(2)))
        .alias("value"),
        value.startswith("s").alias("is_string"),
    )


def _extract_key_and_kind(entry: Column) -> Column:
    value = entry["value"]
    kind = (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("decimal")
    )
    return struct(
        substr(entry["key"], lit(2)).alias("json_key"), kind.alias("json_kind")
    )
