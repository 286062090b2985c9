"""Detect benchmark contamination in training documents using winnowing fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash of every span of
``t`` words. Two texts that share such a span select the same hash at the same offset within it, so
a join on these fingerprints finds every shared span using only a fraction of the k-grams.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.rows import row_key
from tallyward.llm.text import normalized_words, indexes, let, sorted_set
from tallyward.operators.frames import alias_columns, union_all
from tallyward.operators.joins import lookup_join, with_bloom_filter_flag
from tallyward.scratch import materialize

WINDOW_WORDS = 10
# Enough bits for any word position in the longest string Spark supports.
_POSITION_BITS = 30


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window_words`` consecutive words of a benchmark item.

    A shorter item forms a single window, and an item without words has none. Words are normalized
    with ``text.normalized_words``. Each matching fingerprint is expanded to its candidate windows,
    which are compared word for word, so hash collisions cannot cause false positives.

    Null text is treated as empty. Duplicate documents are each reported, and ``doc_id`` may be null.
    Items that share an ``item_id`` count once; an item with a null id matches but is not listed.
    Other columns are ignored. An empty benchmark matches nothing, and empty ``docs`` yield no rows.

    Returns:
        One row per document: ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), the
        merged ``spans`` of matched words (0-based ``start``, exclusive ``end``) and ``item_ids``.
    """
    word_counts, matches = _find_matches(docs, benchmark, window_words)
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return word_counts.join(matches, "key", "left").select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_hit=n_hit, spans=spans, item_ids=F.coalesce("item_ids", F.array())
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows for which ``find_benchmark_overlap`` finds no match, keeping all columns."""
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, window_words)[1].select("key")
    )
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    flagged = with_bloom_filter_flag(keyed_docs, contaminated_keys, ["key"])
    false_positives = flagged.filter("maybe").join(
        contaminated_keys, "key", "left_anti"
    )
    return flagged.filter(~F.col("maybe")).unionByName(false_positives).select("row.*")


def winnow(words: Column, guarantee_threshold: int) -> Column:
    """Compute fingerprints that detect every shared run of ``guarantee_threshold`` words.

    Each holds a k-gram's ``hash`` and its start position ``at``, where k is half the threshold.
    """
    k = (guarantee_threshold + 1) // 2
    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    kgram_hashes = _rolling_reduce(
        word_hashes, k, lambda width, a, b: F.shiftleft(a, 2 * width + 1).bitwiseXOR(b)
    )
    # Pack the position into the low bits so that a window's minimum hash also carries its position.
    packed_hashes = F.transform(
        kgram_hashes, lambda h, pos: F.shiftleft(h, _POSITION_BITS).bitwiseOR(pos)
    )
    window_minima = _rolling_reduce(
        packed_hashes, guarantee_threshold - k + 1, lambda width, a, b: F.least(a, b)
    )

    def unpack_fingerprint(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            *alias_columns(hash=F.shiftright(packed, _POSITION_BITS), at=position)
        )

    return F.transform(F.array_distinct(window_minima), unpack_fingerprint)


def _rolling_reduce(
    values: Column, window_size: int, combine: Callable[[int, Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``window_size`` values, doubling the covered width per pass."""

    def widen(width: int, step: int, partials: Column) -> Column:
        count = F.greatest(F.size(partials) - step, F.lit(0))
        slices = F.slice(partials, 1, count), F.slice(partials, step + 1, count)
        return F.zip_with(*slices, lambda a, b: combine(width, a, b))

    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values, width = let(values, partial(widen, width, step)), width + step
    return values


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` per row, and the ``spans`` and ``item_ids`` per matched row key."""
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    # Short items need a separate, denser winnowing pass, with the shortest length as its threshold.
    min_window_words = windows.agg(F.min("size")).first()[0] or window_words
    thresholds = sorted({min_window_words, window_words})
    index = materialize(_build_fingerprint_index(windows, thresholds, window_words))

    candidates = materialize(_find_candidates(docs, index, thresholds, window_words))
    word_counts = candidates.filter("is_first").select("key", "doc_id", "n_words")
    hash_matches = lookup_join(
        candidates.filter("maybe"), index, ["hash"], "inner", spread_by="key"
    )

    start = F.col("at") - F.col("offset")
    window = F.array_join(
        F.slice("context", start - F.col("context_start") + 1, "size"), " "
    )
    candidate_windows = (
        hash_matches.select("*", F.inline("shapes"))
        .filter((start >= 0) & (start + F.col("size") <= F.col("n_words")))
        .select(
            "key", *alias_columns(start=start, end=start + F.col("size"), window=window)
        )
    )
    verified = lookup_join(
        candidate_windows, windows.drop("size"), ["window"], "inner", spread_by="key"
    )
    matches = verified.groupBy("key").agg(
        _merge_ranges(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return word_counts, matches


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    words = F.col("words")
    size = F.least(F.size(words), F.lit(window_words))
    window_texts = F.transform(
        indexes(F.when(size > 0, F.size(words) - size + 1)),
        lambda start: F.array_join(F.slice(words, start + 1, window_words), " "),
    )
    items = benchmark.select("item_id", normalized_words("text").alias("words"))
    # Compute the size before exploding to avoid copying an item's words into every window row.
    items_with_size = items.withColumn("size", size)
    return items_with_size.select(
        "item_id", "size", F.explode(window_texts).alias("window")
    ).distinct()


def _build_fingerprint_index(
    windows: DataFrame, thresholds: list[int], window_words: int
) -> DataFrame:
    """Map each fingerprint ``hash`` to its ``offset`` in each window and that window's ``size``.

    A window must match in full, so indexing one fingerprint per window is enough.
    """
    window_threshold = F.when(F.col("size") == window_words, window_words).otherwise(
        thresholds[0]
    )
    tokenized = windows.select("size", F.split("window", " ").alias("words"))
    fingerprints = union_all(
        tokenized.filter(window_threshold == threshold).select(
            "size", F.array_min(winnow(F.col("words"), threshold)).alias("mark")
        )
        for threshold in thresholds
    )
    offset_and_size = F.struct(*alias_columns(offset="mark.at", size="size"))
    return fingerprints.groupBy("mark.hash").agg(
        F.collect_set(offset_and_size).alias("shapes")
    )


def _find_candidates(
    docs: DataFrame, index: DataFrame, thresholds: list[int], window_words: int
) -> DataFrame:
    """Find the fingerprints that may be in the index, with their context words, in a single scan.

    The first row of each document is always kept, to carry the document's word count.
    """
    words = F.col("words")
    fingerprints = F.concat(*[winnow(words, threshold) for threshold in thresholds])
    tokenized = docs.select(
        "doc_id", *alias_columns(key=row_key(), words=normalized_words("text"))
    )
    # Codegen only applies when exploding a plain column. Exploding the expression directly would
    # copy all of a document's words for each of its fingerprints.
    winnowed = tokenized.withColumn("marks", fingerprints)
    exploded = winnowed.select(
        "*", F.posexplode_outer("marks").alias("number", "mark")
    ).select(
        "doc_id",
        "key",
        "words",
        "mark.*",
        (F.coalesce("number", F.lit(0)) == 0).alias("is_first"),
    )
    context_start = F.greatest(F.col("at") - window_words + 1, F.lit(0))
    context = F.when(
        F.col("maybe"), F.slice(words, context_start + 1, 2 * window_words - 1)
    )
    n_words = F.size(words).cast("long")
    return (
        with_bloom_filter_flag(exploded, index, ["hash"])
        .filter(F.col("maybe") | F.col("is_first"))
        .withColumns(
            {"n_words": n_words, "context_start": context_start, "context": context}
        )
        .drop("words")
    )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges."""

    def to_ranges(sorted_positions: Column) -> Column:
        starts = F.filter(
            sorted_positions,
            lambda pos, i: ~F.get(sorted_positions, i - 1).eqNullSafe(pos - 1),
        )
        lasts = F.filter(
            sorted_positions,
            lambda pos, i: ~F.get(sorted_positions, i + 1).eqNullSafe(pos + 1),
        )
        return F.zip_with(
            starts,
            lasts,
            lambda start, last: F.struct(*alias_columns(start=start, end=last + 1)),
        )

    positions = F.flatten(
        F.transform(ranges, lambda span: F.sequence(span.start, span.end - 1))
    )
    return let(sorted_set(positions), to_ranges)
