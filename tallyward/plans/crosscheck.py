"""DuckDB reference queries for verifying results independently of Spark.

Each file in ``sql/`` is a template named for what it computes and reads the source tables by name.
A ``$name`` placeholder expands to a setting or, as a subquery, to the file of that name. The
queries favour readability over performance.
"""

from __future__ import annotations

from dataclasses import asdict
from importlib.resources import files
from string import Template

from tallyward.settings import DEFAULTS, Settings


def build_duckdb_sql(name: str, settings: Settings = DEFAULTS) -> str:
    """Render the named SQL template, substituting settings and recursively inlining subqueries."""
    template = Template(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
    substitutions = {
        key: repr(list(value) if isinstance(value, tuple) else value)
        for key, value in asdict(settings).items()
    }
    for placeholder in template.get_identifiers():
        if placeholder not in substitutions:
            substitutions[placeholder] = (
                f"(\n{build_duckdb_sql(placeholder, settings)})"
            )
    return template.substitute(substitutions)
