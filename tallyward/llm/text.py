"""Shared column expressions for text and arrays."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.logic import ColumnOrName, column

# Java matches a positive character class several times faster than the equivalent negated class.
_NORMALIZED_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def normalized_words(text: ColumnOrName) -> Column:
    """Extract runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_NORMALIZED_WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark otherwise re-evaluates an expression inside a lambda for each array element.
    """
    return F.transform(F.array(value), body)[0]


def indexes(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def indexes_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(values, lambda value, index: F.when(predicate(value), index))
    )


def sorted_set(values: Column) -> Column:
    """Return the distinct elements in ascending order."""
    return F.sort_array(F.array_distinct(values))
