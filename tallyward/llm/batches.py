"""Helpers for passing Arrow batches of text to Python in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * CHUNK_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default of 64 MB is buffered off-heap several times for every task.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``chunk_bytes`` bytes, keeping texts whole."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // chunk_bytes, return_index=True
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_chunks(batches: Iterable[pa.Array]) -> Iterator[list]:
    """Yield the values of a stream of string or binary arrays as lists of about a megabyte."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch):
            yield batch[chunk_slice].to_pylist()


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of ``length`` positions, true within any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(edges, minlength=length)[:length] for edges in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0
