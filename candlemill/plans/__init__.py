"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Most plans have a reference implementation in the ``sql`` directory, written in plain DuckDB SQL over
the same tables. The tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from candlemill.plans import audits, indicators, models, performance, signals, storage

_SQL_DIR = files(__name__) / "sql"


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in (
            storage,
            indicators,
            signals,
            performance,
            models,
            audits,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the plan has reference SQL. Model-based and approximate plans have no SQL equivalent."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named SQL file, recursively expanding each ``${other}`` to ``other.sql`` as a subquery."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    )
