"""Extract the main text of web pages by detecting each host's template.

A host's token streams are concatenated into shards. Suffix arrays count the distinct pages on which
each token n-gram occurs, and the counts are summed per host. Repeated text is treated as the site's
template and unique text as content. Markup heuristics handle boilerplate that repetition cannot
reveal, such as reader comments or the menu of a single-page host.

In column and field names, a ``slot`` is a DOM path and an ``edition`` is a group of duplicate pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.logic import is_true
from tallyward.llm.batches import limit_arrow_batch_size
from tallyward.llm.html_blocks import (
    ROOT,
    TextBlock,
    DomPath,
    parse_blocks,
    stable_hash,
)
from tallyward.llm.html_repeats import (
    count_host_editions,
    map_shards,
    with_window_totals,
)
from tallyward.llm.html_shards import REPEAT_TOKENS, Shard, Tokens
from tallyward.llm.substring_dedup import _shuffle_cleanup
from tallyward.llm.text import null_to_empty
from tallyward.operators.frames import alias_columns
from tallyward.operators.joins import lookup_join
from tallyward.scratch import materialize, materialize_bucketed

SHARD_PAGES = 200
SHARD_BYTES = 4 * 2**20
# A DOM path is template if this fraction of its words is repeated; a block, if repeated site-wide.
TEMPLATE_RATIO_THRESHOLD = 0.7
# A repeat is site-wide if it occurs on this fraction of the pages with its DOM path, and on at least
# this many pages. A path found on fewer than half of all pages is treated as if it were on half.
SITE_WIDE_SHARE, SITE_WIDE_PAGES = 0.9, 8
# Articles also share phrases and quotations, so inside an article element a repeat needs this many
# words, and a DOM path must contain repeats on this fraction of the pages with that element.
PASSAGE_WORDS, ARTICLE_SHARE = 8, 0.1
# A page with less unique text is a near-duplicate, so its repeats are not evidence of a template.
ORIGINAL_RATIO_THRESHOLD = 0.2
# A DOM path with a higher link density on a page is treated as a menu.
LINK_DENSITY_THRESHOLD = 0.7

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_SHARD_SCHEMA = "packed binary, size long, tokens long, pages array<struct<host: long, edition: long>>"
_PATH_STATS_SCHEMA = (
    "shard long, host long, edition long, slot long, article long, needed double, "
    "words long, repeated long, likely long, own long, repeats long"
)
_RESULT_SCHEMA = "page_id long, url string, text string, n_template_blocks long"


def extract_main_text(
    pages: DataFrame, shard_pages: int = SHARD_PAGES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Extract the main text from each page's ``html``, joining its blocks in order with spaces.

    Tasks process shards of up to ``shard_pages`` pages or about ``shard_bytes`` of markup. These
    limits only bound memory use: pages are classified using host-wide counts, so sharding does not
    affect the result. Duplicates of an article count as one page, and a passage shared by a few
    articles is kept in all of them.

    Only repeated word sequences are removed. In a block that is mostly template, gaps of fewer than
    ``REPEAT_TOKENS`` words are also removed, as they are template fields such as a date or page number.

    A null or textless page yields an empty string. Pages without a URL form one host. Duplicate rows
    are each reported, ``page_id`` may be null, and other columns are ignored. Empty input yields an
    empty result.

    Returns:
        One row per input row: the integer ``page_id``, ``url``, ``text``, and ``n_template_blocks``,
        the number of blocks classified entirely as template based on repetition.
    """
    limit_arrow_batch_size(pages.sparkSession)
    pages_with_host = pages.select(
        *alias_columns(
            page_id=F.col("page_id").cast("long"),
            url="url",
            html=null_to_empty("html"),
            bytes=F.octet_length(null_to_empty("html")),
            host=F.xxhash64(
                F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1)
            ),
        )
    )
    build_shards = partial(
        _build_shards, shard_pages=shard_pages, shard_bytes=shard_bytes
    )
    parsed = pages_with_host.sortWithinPartitions("host").mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    shards = materialize_bucketed(
        parsed.withColumn("shard", F.monotonically_increasing_id()), "shard"
    )
    with _shuffle_cleanup(pages.sparkSession):
        shard_editions = (
            shards.select("shard", F.inline("pages"))
            .groupBy("shard", "host", "edition")
            .count()
        )
        edition_aggs = alias_columns(copies=F.sum("count"), shards=F.count("*"))
        editions = materialize(
            shard_editions.groupBy("host", "edition").agg(*edition_aggs)
        )
        cross_shard_editions = shard_editions.join(
            editions.filter(F.col("shards") > 1), "edition", "left_semi"
        )
        shards_with_totals = with_window_totals(shards, cross_shard_editions)
        path_stats = materialize(
            map_shards(shards_with_totals, _compute_path_stats, _PATH_STATS_SCHEMA)
        )
        shard_paths = path_stats.select("shard", "host", "slot").distinct()
        classified_paths = shard_paths.join(
            _classify_template_paths(path_stats, editions), ["host", "slot"]
        )
        decisions = F.collect_list(
            F.struct(*classified_paths.drop("shard").columns)
        ).alias("verdicts")
        decisions_by_shard = materialize(
            classified_paths.groupBy("shard").agg(decisions)
        )
    return map_shards(
        shards_with_totals.join(decisions_by_shard, "shard", "left"),
        _extract_shard_text,
        _RESULT_SCHEMA,
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_pages: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition's pages into shards, yielding one row per shard."""
    rows, total_bytes = [], 0
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        rows.append(row)
        total_bytes += row["bytes"]
        if len(rows) >= shard_pages or total_bytes >= shard_bytes:
            yield _parse_shard(rows)
            rows, total_bytes = [], 0
    if rows:
        yield _parse_shard(rows)


def _parse_shard(rows: Sequence[dict]) -> pa.RecordBatch:
    path_cache: dict[tuple, DomPath] = {}
    pages = [parse_blocks(row["html"], path_cache) for row in rows]
    hosts = [row["host"] for row in rows]
    blocks = list(chain.from_iterable(pages))
    content_masks = list(map(_main_content_mask, pages))
    # Pages with the same text after markup-based filtering are duplicates and count as one edition.
    editions = [
        stable_hash(host, *(block.text for block in compress(page, content_mask)))
        for host, page, content_mask in zip(hosts, pages, content_masks)
    ]
    paths = {path.key: path for path in [ROOT, *path_cache.values()]}
    shard = Shard(
        page_id=[row["page_id"] for row in rows],
        url=[row["url"] for row in rows],
        host=np.array(hosts, np.int64),
        edition=np.array(editions, np.int64),
        page=np.repeat(np.arange(len(pages)), list(map(len, pages))),
        slot=np.array([block.slot.key for block in blocks], np.int64),
        text=[block.text for block in blocks],
        link_chars=[block.link_chars for block in blocks],
        is_likely=np.fromiter(chain.from_iterable(content_masks), bool),
        layout=[
            (key, path.parent and path.parent.key, *path[2:])
            for key, path in paths.items()
        ],
    )
    tokens = Tokens.of(shard)
    serialized = shard._replace(spread=tokens.spread(shard.edition)).packed()
    page_entries = [
        {"host": host, "edition": edition} for host, edition in zip(hosts, editions)
    ]
    page_type = pa.struct({"host": pa.int64(), "edition": pa.int64()})
    metadata = {
        "tokens": [len(tokens.codes)],
        "pages": pa.array([page_entries], pa.list_(page_type)),
    }
    return pa.record_batch(
        {name: [value] for name, value in serialized.items()} | metadata
    )


def _compute_path_stats(row: dict) -> pa.Table:
    """Count a shard's total words, and those repeated within the host, per edition and DOM path."""
    shard = Shard.unpacked(row)
    tokens, paths = Tokens.of(shard), shard.slots()
    word_counts = tokens.per_block(tokens.is_word)
    article_keys = _map_paths_to_blocks(shard, paths, _get_outer_article_key).astype(
        np.int64
    )
    repeated_counts = tokens.per_block(
        _repeated_word_mask(
            tokens, count_host_editions(tokens, row["totals"]), article_keys
        )
    )
    group_keys = {
        "shard": np.full(len(word_counts), row["shard"]),
        "host": shard.host[shard.page],
        "edition": shard.edition[shard.page],
        "slot": shard.slot,
        "article": article_keys,
        "needed": _map_paths_to_blocks(shard, paths, _min_template_pages).astype(float),
    }
    counts = {
        "words": word_counts,
        "repeated": repeated_counts,
        "likely": word_counts * shard.is_likely,
        "own": (word_counts - repeated_counts) * shard.is_likely,
        "repeats": (2 * repeated_counts >= word_counts).astype(np.int64),
    }
    groups = pa.table(group_keys | counts).group_by(list(group_keys), use_threads=False)
    sums = groups.aggregate([(name, "sum") for name in counts])
    return pa.table(
        {n: sums[n] for n in group_keys} | {n: sums[f"{n}_sum"] for n in counts}
    )


def _classify_template_paths(path_stats: DataFrame, editions: DataFrame) -> DataFrame:
    """Compute ``is_template`` and the site-wide page threshold ``everywhere`` per host and DOM path.

    The threshold is infinite for hosts that consist mostly of near-duplicates.
    """
    edition_keys = ["host", "edition"]
    is_original = is_true(F.col("is_original"))
    has_unique_text = (F.sum("own") > ORIGINAL_RATIO_THRESHOLD * F.sum("likely")).alias(
        "is_original"
    )
    editions = materialize(
        editions.join(
            path_stats.groupBy(*edition_keys).agg(has_unique_text), edition_keys, "left"
        )
    )
    host_stats = editions.groupBy("host").agg(
        *alias_columns(editions=F.count("*"), originals=F.count_if(is_original))
    )

    def sum_over_originals(column_name: str) -> Column:
        # Use decimals so that the sum does not depend on row order.
        per_copy = (F.col(column_name) / F.col("copies")).cast("decimal(28, 9)")
        return F.sum(F.when(is_original, per_copy))

    sums = [F.sum(name).alias(name) for name in ("words", "repeated", "repeats")]
    path_columns = ["slot", "article", "needed"]
    edition_path_stats = (
        path_stats.groupBy(*edition_keys, *path_columns)
        .agg(*sums)
        .join(editions, edition_keys)
    )
    host_path_stats = edition_path_stats.groupBy("host", *path_columns).agg(
        *alias_columns(
            with_slot=F.count("*"),
            seen_on=F.count_if(is_original & (F.col("repeats") > 0)),
            is_covered=is_true(
                sum_over_originals("repeated")
                >= TEMPLATE_RATIO_THRESHOLD * sum_over_originals("words")
            ),
        )
    )
    article_groups = path_stats.filter(F.col("article") != ROOT.key).groupBy(
        "host", "article"
    )
    article_stats = article_groups.agg(
        F.count_distinct("edition").alias("with_article")
    )
    host_path_stats = host_path_stats.join(article_stats, ["host", "article"], "left")
    min_pages = F.greatest("needed", ARTICLE_SHARE * F.col("with_article"))
    is_template = F.col("is_covered") & (F.col("seen_on") >= min_pages)
    effective_page_count = F.greatest("with_slot", F.col("editions") / 2)
    site_wide_threshold = F.when(
        2 * F.col("originals") > F.col("editions"),
        F.greatest(F.lit(SITE_WIDE_PAGES), SITE_WIDE_SHARE * effective_page_count),
    ).otherwise(np.inf)
    joined = lookup_join(
        materialize(host_path_stats),
        materialize(host_stats),
        ["host"],
        spread_by="slot",
    )
    return joined.select(
        "host",
        "slot",
        *alias_columns(is_template=is_template, everywhere=site_wide_threshold),
    )


def _extract_shard_text(row: dict) -> pa.Table:
    shard = Shard.unpacked(row)
    tokens, paths = Tokens.of(shard), shard.slots()
    is_removed = _template_word_mask(shard, tokens, paths, row)
    removed_counts = tokens.per_block(is_removed)
    block_ends = np.cumsum(tokens.sizes)
    is_template = removed_counts == tokens.per_block(tokens.is_word)
    pages: list[list[TextBlock]] = [[] for _ in shard.url]
    for i in np.flatnonzero(~is_template):
        text = full_text = shard.text[i]
        if removed_counts[i]:
            keep_mask = ~is_removed[
                block_ends[i] - tokens.sizes[i] + 1 : block_ends[i] - 1
            ]
            text = " ".join(compress(full_text.split(" "), keep_mask))
        link_chars = shard.link_chars[i] * len(text) // len(full_text)
        pages[shard.page[i]].append(TextBlock(paths[shard.slot[i]], text, link_chars))
    texts = [
        " ".join(block.text for block in compress(page, _main_content_mask(page)))
        for page in pages
    ]
    return pa.table(
        {
            "page_id": pa.array(shard.page_id, pa.int64()),
            "url": pa.array(shard.url, pa.string()),
            "text": pa.array(texts, pa.string()),
            "n_template_blocks": np.bincount(
                shard.page[is_template], minlength=len(pages)
            ),
        }
    )


def _template_word_mask(
    shard: Shard, tokens: Tokens, paths: dict[int, DomPath], row: dict
) -> np.ndarray:
    """Return a token mask of the words that belong to their host's template."""
    decisions_by_path = {
        (decision["host"], decision["slot"]): decision
        for decision in row["verdicts"] or []
    }
    decisions = [
        decisions_by_path[key] for key in zip(shard.host[shard.page], shard.slot)
    ]
    in_template_path = np.array(
        [decision["is_template"] for decision in decisions], bool
    )
    expand_to_tokens = partial(np.repeat, repeats=tokens.sizes)
    edition_counts = count_host_editions(tokens, row["totals"])
    word_counts = tokens.per_block(tokens.is_word)
    is_repeated = _repeated_word_mask(
        tokens,
        edition_counts,
        _map_paths_to_blocks(shard, paths, _get_outer_article_key),
    )
    is_site_wide = tokens.words_in(
        edition_counts
        >= expand_to_tokens([decision["everywhere"] for decision in decisions])
    )

    in_repeated_block = expand_to_tokens(
        in_template_path & (2 * tokens.per_block(is_repeated) >= word_counts)
    )
    in_site_wide_block = expand_to_tokens(
        tokens.per_block(is_site_wide) >= TEMPLATE_RATIO_THRESHOLD * word_counts
    )
    is_removed = (
        is_repeated & in_repeated_block
        | is_site_wide & in_site_wide_block
        | (_run_lengths(is_site_wide) >= PASSAGE_WORDS)
    )
    is_remaining = tokens.is_word & ~is_removed
    return is_removed | is_remaining & (in_repeated_block | in_site_wide_block) & (
        _run_lengths(is_remaining) < REPEAT_TOKENS
    )


def _repeated_word_mask(
    tokens: Tokens, edition_counts: np.ndarray, article_keys: np.ndarray
) -> np.ndarray:
    """Return a token mask of the words in repeats that meet the minimum length for their block."""
    min_run_lengths = np.where(article_keys == ROOT.key, 1, PASSAGE_WORDS)
    return _run_lengths(tokens.words_in(edition_counts > 1)) >= np.repeat(
        min_run_lengths, tokens.sizes
    )


def _run_lengths(mask: np.ndarray) -> np.ndarray:
    """Return the length of the run of true values containing each element, or 0 if it is false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    run_sizes = edges[1::2] - edges[::2]
    lengths = np.zeros(len(mask), np.int64)
    lengths[mask] = np.repeat(run_sizes, run_sizes)
    return lengths


def _map_paths_to_blocks(
    shard: Shard, paths: dict[int, DomPath], func: Callable[[DomPath], float]
) -> np.ndarray:
    """Apply ``func`` to each distinct DOM path and return the result for each block."""
    keys, inverse = np.unique(shard.slot, return_inverse=True)
    return np.array([func(paths[key]) for key in keys])[inverse]


def _get_outer_article_key(slot: DomPath) -> int:
    """Return the key of the outermost enclosing article element, or the root key if there is none."""
    return [
        ROOT,
        *(ancestor for ancestor in _iter_ancestors(slot) if ancestor.article),
    ][-1].key


def _min_template_pages(slot: DomPath) -> float:
    """Return the minimum pages with repeats for a DOM path to be template; higher inside articles."""
    if not any(ancestor.article for ancestor in _iter_ancestors(slot)):
        return 2
    return np.inf if slot.tag == "h1" else 3


def _main_content_mask(blocks: Sequence[TextBlock]) -> list[bool]:
    """Return a mask of the page's blocks that markup heuristics classify as main content."""
    char_counts, link_chars = Counter(), Counter()
    for block in blocks:
        char_counts[block.slot.key] += len(block.text)
        link_chars[block.slot.key] += block.link_chars
    paths = list({block.slot.key: block.slot for block in blocks}.values())
    menu_keys = {
        p.key
        for p in paths
        if p.tag != "h1"
        and link_chars[p.key] > LINK_DENSITY_THRESHOLD * char_counts[p.key]
    }
    candidates = [
        path for path in paths if not path.furniture and path.key not in menu_keys
    ]
    region = (
        _find_article_region(paths, candidates, char_counts) if candidates else None
    )
    content_keys = {path.key for path in candidates if _is_region_content(path, region)}
    return [block.slot.key in content_keys for block in blocks]


def _find_article_region(
    paths: Sequence[DomPath], candidates: Sequence[DomPath], char_counts: Counter
) -> DomPath:
    """Find the DOM path that contains the article.

    Prefer the innermost article element enclosing the title, then the one enclosing most of the
    text. Without article markup, use the innermost element with the title and most other text.
    """

    def count_content_chars(region: DomPath) -> int:
        return sum(
            char_counts[path.key]
            for path in candidates
            if path.tag != "h1" and _is_region_content(path, region)
        )

    title_ancestors = [
        ancestor
        for path in candidates
        if path.tag == "h1"
        for ancestor in _iter_ancestors(path.parent)
    ]
    if article_match := next(
        (ancestor for ancestor in title_ancestors if ancestor.article), None
    ):
        return article_match
    # An element wrapping the whole page is not boilerplate, even if it is a form or named like a sidebar.
    common_keys = set.intersection(
        *[{ancestor.key for ancestor in _iter_ancestors(p.parent)} for p in paths]
    )
    page_root = next(
        (
            ancestor
            for ancestor in _iter_ancestors(paths[0])
            if ancestor.key in common_keys
        ),
        ROOT,
    )
    by_size = sorted(candidates, key=lambda slot: -char_counts[slot.key])
    article_ancestors = (
        ancestor
        for path in by_size
        for ancestor in _iter_ancestors(path)
        if ancestor.article
    )
    article_match = (
        ancestor
        for ancestor in article_ancestors
        if ancestor.tag == "main" or _is_region_content(ancestor, page_root)
    )
    title_regions = (
        ancestor
        for ancestor in title_ancestors
        if 2 * count_content_chars(ancestor) > count_content_chars(page_root)
    )
    return next(chain(article_match, title_regions), page_root)


def _is_region_content(slot: DomPath, region: DomPath) -> bool:
    """Return whether a DOM path is inside ``region`` and outside any likely boilerplate within it."""
    is_title = (
        slot.tag in _HEADING_TAGS and slot.parent.tag == "header" and region.article
    )
    is_content = slot.suspicions - is_title <= region.suspicions
    return is_content and any(
        ancestor.key == region.key for ancestor in _iter_ancestors(slot, stop="article")
    )


def _iter_ancestors(slot: DomPath | None, stop: str | None = None) -> Iterator[DomPath]:
    """Yield a DOM path and its ancestors, up to and including the first with the tag ``stop``."""
    while slot:
        yield slot
        slot = None if slot.tag == stop else slot.parent
