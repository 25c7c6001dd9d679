"""JSON Lines reader with schema inference."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, struct
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from threadloom.session import configured
from threadloom.sources.scratch import materialize

_PLACEHOLDER_KEY = "__filler_for_inference__"
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Schema inference drops empty objects and treats empty strings as null, so substitute placeholders for them.
_EMPTY_VALUE_REPLACEMENTS = {
    r"\{\s*\}": f'{{"{_PLACEHOLDER_KEY}":0}}',
    r'""(?!\s*:)': '"text"',
}


def read_with_inferred_schema(
    spark: SparkSession, path: str, expected: StructType
) -> DataFrame:
    """Read plain or compressed JSON Lines with a column for every key found in the input.

    Schema inference resolves type conflicts by widening, which makes ``37`` and ``"37"`` indistinguishable.
    Affected fields in ``expected`` are read as variants to preserve the distinction. Fields that only
    contain empty objects are also read as variants. For duplicate keys, the last value is kept.

    JSON keys are case-sensitive but column names are not. When keys differ only in case, the first in
    lowercase-first order keeps its name and the others get trailing underscores.
    """
    with configured(spark, {"spark.sql.caseSensitive": "true"}):
        inferred = _infer_schema(spark, path)
        schema = (
            _prevent_type_widening(inferred, expected)
            if isinstance(inferred, StructType)
            else expected
        )
        df = spark.read.json(path, schema, lineSep="\n")
        renamed_schema = _disambiguate_field_names(schema)
        if renamed_schema == schema:
            return df
        return materialize(
            df.select(struct("*").cast(renamed_schema).alias("row")).select("row.*")
        )


def _infer_schema(spark: SparkSession, path: str) -> DataType:
    text = col("value")
    for empty_pattern, replacement in _EMPTY_VALUE_REPLACEMENTS.items():
        unquoted_pattern = rf'\G((?:[^"{{]++|(?!{empty_pattern})(?:\{{|{_STRING_LITERAL_PATTERN}))*+){empty_pattern}'
        text = regexp_replace(text, unquoted_pattern, f"$1{replacement}")
    # Only the JVM reader accepts a Dataset[String], and unlike the file reader it allows duplicate keys.
    as_dataset = getattr(spark.read.text(path, lineSep="\n").select(text)._jdf, "as")
    lines = as_dataset(getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING())
    return _merge_types(
        [DataFrame(spark._jsparkSession.read().json(lines), spark).schema]
    )


def _merge_types(dtypes: list[DataType]) -> DataType:
    """Merge ``dtypes`` into a common type with no empty structs or duplicate field names."""
    type_classes = {type(dtype) for dtype in dtypes}
    if type_classes == {ArrayType}:
        return ArrayType(_merge_types([dtype.elementType for dtype in dtypes]))
    if type_classes != {StructType}:
        return dtypes[0] if len(set(dtypes)) == 1 else VariantType()
    types_by_name = defaultdict(list)
    for field in (
        field for dtype in dtypes for field in dtype if field.name != _PLACEHOLDER_KEY
    ):
        types_by_name[field.name].append(field.dataType)
    fields = [
        StructField(name, _merge_types(types))
        for name, types in sorted(types_by_name.items())
    ]
    return StructType(fields) if fields else VariantType()


def _prevent_type_widening(inferred: DataType, expected: DataType | None) -> DataType:
    if isinstance(inferred, StructType) and isinstance(expected, StructType):
        expected_types = {field.name: field.dataType for field in expected}
        return StructType(
            [
                StructField(
                    f.name,
                    _prevent_type_widening(f.dataType, expected_types.get(f.name)),
                )
                for f in inferred
            ]
        )
    if (
        expected is None
        or type(inferred) is type(expected)
        or (inferred, expected) == (LongType(), DoubleType())
    ):
        return inferred
    return expected if expected == StringType() else VariantType()


def _disambiguate_field_names(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_disambiguate_field_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    used_names, renames = set(), {}
    for name in sorted(dtype.names, key=str.swapcase):
        renames[name] = name
        while renames[name].lower() in used_names:
            renames[name] += "_"
        used_names.add(renames[name].lower())
    return StructType(
        [
            StructField(renames[field.name], _disambiguate_field_names(field.dataType))
            for field in dtype
        ]
    )
