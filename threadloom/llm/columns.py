"""Helpers for adding an operator's columns to a DataFrame regardless of its other columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from threadloom.functions.evaluation import evaluate_once


def sanitize_text(name: str) -> Column:
    """Replace nulls in a text column with the empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(name), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once per row, and add each of its fields as a column."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct_expr)
    field_columns = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(field_columns).drop(temp_col)


def with_udf_result(
    df: DataFrame, name: str, udf: Callable[[Column], Column], argument: Column
) -> DataFrame:
    """Add a column that a Python UDF computes from an expression with nested lambdas.

    Spark cannot plan such a call directly, so the argument is first projected to a column that it will not inline.
    """
    temp_col = unique_column_name(df, "_argument")
    return (
        df.withColumn(temp_col, evaluate_once(argument))
        .withColumn(name, udf(col(temp_col)))
        .drop(temp_col)
    )


def apply_preserving_columns(
    df: DataFrame, input_cols: Sequence[str], operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that reads or rewrites ``input_cols``, and return only the original columns of ``df``.

    All other columns are temporarily renamed so that the operator cannot overwrite them.
    """
    names = [
        name if name in input_cols else f"_carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return operator(df.toDF(*names)).select(*names).toDF(*df.columns)
