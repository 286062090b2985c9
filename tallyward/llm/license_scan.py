"""Licence detection using prioritized signature rules, implemented as column expressions.

A scan makes a single pass over the texts, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.license_rules import RULES, Rule
from tallyward.llm.text import normalized_words, indexes_where, let
from tallyward.operators.frames import alias_columns

_RULES_SCHEMA = (
    "array<struct<label: string, keyword: string, pattern: string, priority: int, "
    "confidence: double, number: int>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Apply ``rules`` to the full ``text`` of each document.

    Null text yields no words and no matches. Rows are scanned independently, so duplicate rows and
    null IDs need no special handling. Other columns are ignored, and empty input gives empty output.

    Returns:
        One row per input row, with ``doc_id``, ``n_words``, all ``matches`` and the ``detections``
        remaining after overlap resolution. Both arrays are in text order, with fields ``start``
        (zero-based word offset), ``end`` (exclusive), ``rule`` (index into ``rules``), ``label``,
        ``priority`` and ``confidence``.
    """

    def scan_words(words: Column) -> Column:
        def build_result(matches: Column) -> Column:
            n_words = F.size(words).cast("long")
            return F.struct(
                *alias_columns(
                    n_words=n_words,
                    matches=matches,
                    detections=resolve_overlaps(matches),
                )
            )

        return let(find_rule_matches(words, rules), build_result)

    return docs.select(
        "doc_id", F.inline(F.transform(F.array(normalized_words("text")), scan_words))
    )


def find_rule_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches, in text order, for the rules whose keyword appears in ``words``."""
    whole_word_rules = [
        rule._asdict() | {"pattern": f" ({rule.pattern})(?= )", "number": idx}
        for idx, rule in enumerate(rules)
    ]
    rules_array = F.from_json(F.lit(json.dumps(whole_word_rules)), _RULES_SCHEMA)
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")

    def match_rule(padded_text: Column, rule: Column) -> Column:
        def build_match(first: Column, last: Column) -> Column:
            rule_fields = {
                name: rule[name] for name in ("label", "priority", "confidence")
            }
            return F.struct(
                *alias_columns(
                    start=first, end=last + 1, rule=rule.number, **rule_fields
                )
            )

        def extract_spans(marked_words: Column) -> Column:
            starts = indexes_where(marked_words, lambda word: word.startswith("<"))
            return F.zip_with(
                starts,
                indexes_where(marked_words, lambda word: word.endswith(">")),
                build_match,
            )

        # Normalized words contain no punctuation, so angle brackets can safely delimit matches.
        bracketed = F.split(
            F.trim(F.regexp_replace(padded_text, rule.pattern, " <$1>")), " "
        )
        return F.when(
            F.regexp_like(padded_text, rule.pattern), let(bracketed, extract_spans)
        )

    def match_candidate_rules(found_keywords: Column) -> Column:
        def search(padded_text: Column) -> Column:
            candidate_rules = F.filter(
                rules_array, lambda rule: F.array_contains(found_keywords, rule.keyword)
            )
            matches_per_rule = F.transform(
                candidate_rules, lambda rule: match_rule(padded_text, rule)
            )
            return F.sort_array(F.flatten(F.array_compact(matches_per_rule)))

        padded_text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return F.when(F.size(found_keywords) > 0, let(padded_text, search)).otherwise(
            F.array()
        )

    return let(F.array_intersect(words, keywords), match_candidate_rules)


def resolve_overlaps(matches: Column) -> Column:
    """Drop matches that overlap one of higher priority or are contained in one of equal priority.

    For matches with the same span and priority, keep the one from the earlier rule.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.start < match.end) & (match.start < other.end)
        contains = (other.start <= match.start) & (match.end <= other.end)
        is_longer = other.end - other.start > match.end - match.start
        wins_tie = contains & (is_longer | (other.rule < match.rule))
        return F.when(other.priority == match.priority, wins_tie).otherwise(
            overlaps & (other.priority > match.priority)
        )

    def drop_suppressed(search_radius: Column) -> Column:
        def should_keep(match: Column, idx: Column) -> Column:
            nearby = F.slice(
                matches,
                F.greatest(idx - search_radius, F.lit(0)) + 1,
                2 * search_radius + 1,
            )
            return ~F.exists(nearby, lambda other: suppresses(other, match))

        return F.filter(matches, should_keep)

    # A rule starts at most one match per word, which bounds the array distance between overlaps.
    max_length = F.array_max(
        F.transform(matches, lambda match: match.end - match.start)
    )
    return let(max_length * F.size(F.array_distinct(matches.rule)), drop_suppressed)
