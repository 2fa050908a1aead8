"""DuckDB statements of what the jobs compute, used to test them.

Each ``<name>.sql`` file beside the jobs states one job's result over the
landed tables, registered as views under their table names. Every file is
appended to the common table expressions of ``silver_tables.sql`` (silver and
gold rows); a file that needs more expressions starts with a comma and extends
that list before its final SELECT.
"""

from __future__ import annotations

from importlib import resources

COMMON = "silver_tables"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    names = []
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql") and item.name != f"{COMMON}.sql":
            names.append(item.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """Full DuckDB statement for a job: the common expressions, then the job's own text."""
    return _text(COMMON) + _text(name)
