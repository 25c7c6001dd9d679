"""Helpers that bound Python worker memory, regardless of the size of the batches Spark sends."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CACHE_BYTES = 48 * 2**20
_CACHE_ENTRY_BYTES = 140


def iter_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split an array of strings or lists into consecutive slices.

    Each slice holds at most ``limit`` bytes (strings) or elements (lists), not counting its last row.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length(values) if is_list else pc.binary_length(values))
        .fill_null(0)
        .to_numpy()
    )
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // limit, return_index=True, return_counts=True
    )
    return (values.slice(start, count) for start, count in zip(starts, counts))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


class BatchCache:
    """Caches the per-string results of a batch function. The cache is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]]):
        self._compute = compute
        self._known: dict[str, Any] = {}
        self._bytes = 0

    def map(self, groups: list[list[str]]) -> list[Iterator[Any]]:
        """Return the result for every string in each group, computing only the cache misses."""
        if self._bytes > _MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        misses = list(set(chain.from_iterable(groups)).difference(self._known))
        if misses:
            self._known.update(zip(misses, self._compute(misses), strict=True))
            self._bytes += sum(map(len, misses)) + _CACHE_ENTRY_BYTES * len(misses)
        return [map(self._known.__getitem__, group) for group in groups]
