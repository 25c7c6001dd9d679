"""Write valid records and quarantine rejected lines in a single pass, without caching the input."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json, when

from threadloom.operators import records
from threadloom.session import configured
from threadloom.sources import files
from threadloom.sources.archives import EVEN_SPLIT_SETTINGS
from threadloom.sources.scratch import remove_scratch, allocate_scratch_path
from threadloom.sources.tables import write_table

_REJECTED_STATUS = "refused"


def write_with_quarantine(
    parsed: DataFrame,
    path: str,
    quarantine_path: str,
    *,
    columns: list[str],
    partition_by: str,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write ``columns`` of the valid records to the new directory ``path``, and rejected lines to ``quarantine_path``.

    One job stages both next to ``path``, partitioned by status. The valid partition is then renamed into place, so
    the output appears atomically. Rejected lines are staged as JSON in the first column, which must be a string.
    """
    spark = parsed.sparkSession
    payload_col = columns[0]
    is_rejected = col("reason").isNotNull()
    line_struct = struct(
        "line_id",
        "file_name",
        col("line_text").cast("binary").alias("line_text"),
        "reason",
    )
    exprs = {name: when(~is_rejected, col(name)) for name in (*columns, partition_by)}
    exprs[payload_col] = exprs[payload_col].otherwise(to_json(line_struct))
    combined = parsed.select(
        *(expr.alias(name) for name, expr in exprs.items()),
        is_rejected.alias(_REJECTED_STATUS),
    )

    staging_path = allocate_scratch_path(spark, "staging", beside=path)
    valid_path, rejected_path = (
        f"{staging_path}/{_REJECTED_STATUS}={status}" for status in ("false", "true")
    )
    try:
        with configured(spark, EVEN_SPLIT_SETTINGS):
            arrange(combined).write.save(
                staging_path,
                file_format,
                partitionBy=[_REJECTED_STATUS, partition_by],
                **options,
            )
        for directory in (valid_path, rejected_path):
            files.mark_committed(spark, directory)
        rejected_json = spark.read.load(
            rejected_path,
            file_format,
            f"`{payload_col}` string",
            recursiveFileLookup=True,
        )
        lines = rejected_json.select(
            inline(
                array(
                    from_json(
                        payload_col, parsed.select(line_struct).schema[0].dataType
                    )
                )
            )
        )
        write_table(
            records.get_rejected_lines(
                lines.withColumn("line_text", col("line_text").cast("string"))
            ),
            quarantine_path,
        )
        files.move(spark, valid_path, path)
    finally:
        remove_scratch(spark, staging_path)
