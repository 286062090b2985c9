"""Null-safe predicates and conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, as source names may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_one_of(value: ColumnOrName, allowed: Iterable[str]) -> Column:
    """Return whether the value exactly matches one of ``allowed``. Null yields false."""
    return is_true(column(value).isin(list(allowed)))


def case_when(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))
