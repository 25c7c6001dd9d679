"""Helpers that control expression evaluation and code generation."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row. Use only as a top-level column.

    Predicate pushdown inlines an expression into every filter pushed past it, but the optimiser cannot
    push a filter past the generator that produces the filtered column.
    """
    return explode(array(expr))


def without_codegen(expr: Column) -> Column:
    """Exclude an expression from code generation. Intended for large branches that few rows reach.

    The JVM does not JIT-compile methods over 8,000 bytes, so such branches can slow down every row. Spark
    skips codegen for expressions with a lambda and splits the rest of the projection into separate methods.
    """
    return transform(array(expr), lambda value: value)[0]
