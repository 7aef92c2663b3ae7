"""Reference SQL for reports whose result SQL can state.

Each ``<report>.sql`` file computes, in DuckDB's dialect over the audited
tables registered as views under their names, what the report of that name
returns.  The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
