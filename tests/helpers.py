"""Helpers for building test DataFrames and comparing results."""

import json
import math
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadloom.schema import COMMENT_SCHEMA
from threadloom.sources.batches import BatchTable

ARCHIVE_LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

# Lower the thresholds so that small tables get the same query plans as large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


def make_df(spark, schema, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns omitted from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_comment(comment_id, parent=None, **fields) -> dict:
    """Build a comment record that replies to ``parent``, or a top-level comment if no parent is given."""
    return {
        "id": comment_id,
        "name": f"t1_{comment_id}",
        "parent_id": f"t1_{parent}" if parent else "t3_thread",
        "link_id": "t3_thread",
        "subreddit": "cats",
        "subreddit_id": "t5_cats",
        "author": "ann",
        "created_utc": "1420070400",
        "retrieved_on": 1,
        **fields,
    }


def comments(spark, *rows) -> DataFrame:
    """Build a DataFrame with the comment schema."""
    return make_df(spark, COMMENT_SCHEMA, rows)


def make_archive_line(comment_id, **fields) -> str:
    """Build a comment and return it as a JSON archive line."""
    return json.dumps(make_comment(comment_id, **fields))


def archive_lines(spark, **archives) -> DataFrame:
    """Build a DataFrame from lists of lines keyed by archive name, with ``line_id`` starting at 1."""
    entries = [(name, text) for name, lines in archives.items() for text in lines]
    return make_df(
        spark,
        ARCHIVE_LINE_SCHEMA,
        [(line_id, *entry) for line_id, entry in enumerate(entries, 1)],
    )


def rows(result, *columns) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples in deterministic order, with timestamps as microseconds."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [
        (c.cast("int64") if pa.types.is_timestamp(c.type) else c).to_pylist()
        for c in result.columns
    ]
    return sorted(zip(*values), key=_order)


def assert_rows(result, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    actual = result if isinstance(result, list) else rows(result)
    expected = sorted(expected, key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _approx_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_declared_columns(query, result_df: DataFrame) -> None:
    """Compare a query's column names and types with its line in ``query_columns.txt``."""
    lines = Path(__file__).with_name("query_columns.txt").read_text().splitlines()
    expected_ddl = dict(line.split(": ", 1) for line in lines)[query.__name__]
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_ddl).simpleString()
    )


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_write_failure(table_name: str):
    """Return a context manager that makes batch writes to the given table fail."""
    original_write = BatchTable.write

    def write_or_fail(batch_table, *args):
        if table_name in batch_table.path.split("/"):
            raise OSError("crash made up for the test")
        original_write(batch_table, *args)

    return mock.patch.object(BatchTable, "write", write_or_fail)


def corrupt_files_without_values(directory, column: str, *values) -> int:
    """Corrupt each Parquet file under ``directory`` with none of ``values`` in ``column``. Return the file count."""
    files_to_corrupt = [
        file
        for file in directory.rglob("*.parquet")
        if not {*values} & {*pq.read_table(file)[column].to_pylist()}
    ]
    for file in files_to_corrupt:
        file.write_text("made up for the test: unreadable")
    return len(files_to_corrupt)


def _order(row):
    return repr([v for v in row if not isinstance(v, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _approx_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
