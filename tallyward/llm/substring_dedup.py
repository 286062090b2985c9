"""Substring deduplication by recompression: remove passages that occur in an earlier document.

1. *Prefilter.* Recompression assigns each word window a core, its highest-level interior symbol.
   Windows whose core occurs once in the corpus cannot be duplicates, which rules out most windows.
2. *Verify.* The remaining windows are hashed in full to 128 bits, and each hash is assigned to the
   first document that contains it.
3. *Remove.* Each document drops the words of windows assigned to another document.

Both searches use partial aggregation, so even a passage in a third of all documents causes no
skew. Only the results, keyed by document, are joined back to the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.batches import (
    coverage_mask,
    limit_arrow_batch_size,
    iter_chunk_slices,
)
from tallyward.llm.recompression import hash_window_cores, hash_windows
from tallyward.llm.text import null_to_empty
from tallyward.operators.frames import alias_columns
from tallyward.scratch import materialize

WINDOW_WORDS = 13
_NULL_ID_RANK = 2**63 - 2**32
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


class _Words(NamedTuple):
    """The flattened words of a batch of texts, with their hashes and each text's start offset."""

    values: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Words:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        values = tokens.flatten().filter(is_word)
        rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        encoded = values.cast(pa.large_binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return cls(values, hashes[encoded.indices.to_numpy()], offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def opens_window(self, width: int) -> np.ndarray:
        starts, ends = self.offsets[:-1], self.offsets[1:]
        return coverage_mask(
            starts, np.maximum(ends - width + 1, starts), len(self.hashes)
        )


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within one document are kept. A null text has no words.
    Rows with the same id are not deduplicated against each other. Rows with a null id rank last,
    ordered by a hash of their text. Other columns are ignored, and empty input produces empty output.

    Returns:
        For each row: the integer ``doc_id``, the remaining words joined by spaces as ``text``,
        ``n_words``, ``n_removed`` and the ``removed`` spans (zero-based ``start``, exclusive ``end``).
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.hash(null_to_empty("text"))
    rank = F.coalesce(doc_id, text_hash + _NULL_ID_RANK)
    texts = docs.select(
        *alias_columns(
            doc_id=doc_id, rank=rank, variant=text_hash, text=null_to_empty("text")
        )
    )

    def map_chunks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_slice in iter_chunk_slices(batch["text"]):
                    chunk = batch[chunk_slice]
                    yield pa.record_batch(
                        func(chunk, _Words.of(chunk["text"]), window_words)
                    )

        return df.mapInArrow(process_batches, schema)

    cores = map_chunks(
        texts, _find_core_runs, "core long, rank long, variant int, windows long"
    )
    location_aggs = [F.min(name).alias(name) for name in ("rank", "variant", "windows")]
    unique_cores = (
        cores.groupBy("core")
        .agg(F.count("*").alias("uses"), *location_aggs)
        .filter(F.col("uses") == 1)
    )
    unique_runs = _collect_per_document(
        unique_cores, ["rank", "variant"], "windows", "unique"
    )
    # Compare ``variant`` by XOR to keep it out of the join key, so both joins share one shuffle.
    join_condition = [
        texts.rank == unique_runs.rank,
        texts.variant.bitwiseXOR(unique_runs.variant) == 0,
    ]
    annotated_texts = texts.join(unique_runs, join_condition, "left").select(
        "doc_id", texts.rank, "text", "unique"
    )

    window_hashes = map_chunks(
        annotated_texts, _hash_candidate_windows, "high long, low long, rank long"
    )
    first_occurrences = window_hashes.groupBy("high", "low").agg(
        F.min("rank").alias("rank")
    )
    owned_hashes = _collect_per_document(first_occurrences, ["rank"], "low", "owned")
    return map_chunks(
        annotated_texts.join(owned_hashes, "rank", "left"),
        _remove_duplicate_spans,
        _RESULT_SCHEMA,
    )


def _collect_per_document(
    df: DataFrame, key_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Materialize one array of values per document, bounded in size by the document's word count."""
    # Repartition first: partial aggregation would only wrap single values in arrays.
    grouped = df.select(*key_cols, value_col).repartition(*key_cols).groupBy(*key_cols)
    with _shuffle_cleanup(df.sparkSession):
        return materialize(grouped.agg(F.collect_list(value_col).alias(output_col)))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _find_core_runs(batch: pa.RecordBatch, words: _Words, width: int) -> dict:
    """Return one row per run of windows with the same core, with its packed start and length."""
    starts = np.flatnonzero(words.opens_window(width))
    cores = hash_window_cores(words.hashes, width)[starts]
    rows = words.row_of(starts)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (cores[1:] != cores[:-1]) | (rows[1:] != rows[:-1])
    run_starts = np.flatnonzero(is_run_start)
    rows = rows[run_starts]
    run_lengths = np.diff(run_starts, append=len(starts))
    return {
        "core": cores[run_starts].view(np.int64),
        "rank": batch["rank"].take(rows),
        "variant": batch["variant"].take(rows),
        "windows": (starts[run_starts] - words.offsets[rows]) << 32 | run_lengths,
    }


def _find_candidate_starts(
    batch: pa.RecordBatch, words: _Words, width: int
) -> np.ndarray:
    """Return the start positions of windows whose core occurs more than once."""
    runs = batch["unique"].flatten().to_numpy()
    run_starts = words.offsets[pc.list_parent_indices(batch["unique"]).to_numpy()] + (
        runs >> 32
    )
    is_unique = coverage_mask(
        run_starts, run_starts + (runs & 0xFFFFFFFF), len(words.hashes)
    )
    return np.flatnonzero(words.opens_window(width) & ~is_unique)


def _hash_candidate_windows(batch: pa.RecordBatch, words: _Words, width: int) -> dict:
    starts = _find_candidate_starts(batch, words, width)
    high, low = (
        half.view(np.int64) for half in hash_windows(words.hashes, starts, width)
    )
    return {"high": high, "low": low, "rank": batch["rank"].take(words.row_of(starts))}


def _remove_duplicate_spans(batch: pa.RecordBatch, words: _Words, width: int) -> dict:
    starts = _find_candidate_starts(batch, words, width)
    # The low 64 hash bits suffice within a document; adding the row index distinguishes documents.
    window_keys = hash_windows(words.hashes, starts, width)[1].view(
        np.int64
    ) + words.row_of(starts)
    owned_keys = pc.add(
        batch["owned"].flatten(), pc.list_parent_indices(batch["owned"])
    )
    duplicate_starts = starts[
        ~pc.is_in(window_keys, owned_keys).to_numpy(zero_copy_only=False)
    ]
    is_removed = coverage_mask(
        duplicate_starts, duplicate_starts + width, len(words.hashes)
    )

    cumulative_removed = np.append(0, np.cumsum(is_removed))[words.offsets]
    remaining_words = pa.ListArray.from_arrays(
        words.offsets - cumulative_removed, words.values.filter(~is_removed)
    )
    return {
        "doc_id": batch["doc_id"],
        "text": pc.binary_join(remaining_words, pa.scalar(" ", words.values.type)),
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(cumulative_removed),
        "removed": _merge_removed_windows(duplicate_starts, words, width),
    }


def _merge_removed_windows(starts: np.ndarray, words: _Words, width: int) -> pa.Array:
    """Merge each text's overlapping or adjacent removed windows into word spans."""
    rows = words.row_of(starts)
    is_first = (np.diff(starts, prepend=0) > width) | (np.diff(rows, prepend=-1) > 0)
    rows = rows[is_first]
    is_last = np.roll(is_first, -1)
    bounds = [
        starts[is_first] - words.offsets[rows],
        starts[is_last] + width - words.offsets[rows],
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(words.offsets))), spans
    )
