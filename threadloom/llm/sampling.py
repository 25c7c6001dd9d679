"""Bounded-size sampling that does not depend on partitioning."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(
    df: DataFrame, n_rows: int, sample_size: int, row_hash: Column
) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` input rows, taking those with the lowest 64-bit ``row_hash``.

    A plain top-k would shuffle up to ``sample_size`` rows from every task to a single task, so a hash threshold
    first filters the input down to about twice ``sample_size`` rows.
    """
    fraction = (2 * sample_size + 64) / max(n_rows, 1)
    candidates = (
        df.where(row_hash < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(row_hash).limit(sample_size)
