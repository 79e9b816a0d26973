"""Reference SQL of the analysis jobs, for checking them on another engine.

Each ``<name>.sql`` states what the job of that name returns, as plain SQL
over the raw tables (DuckDB dialect).  ``readings.sql`` defines the cleaned
readings as common table expressions; a body starting with a comma extends
that ``WITH`` list, any other body is the final ``SELECT``.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "readings.sql")


def reference_sql(name: str) -> str:
    """Full SQL of one job: the cleaned-readings CTEs followed by the job's body.

    ``reference_sql("readings")`` gives the CTEs alone, to be followed by a body.
    """
    if name == "readings":
        return _text("readings")
    body = _text(name).strip()
    return _text("readings").rstrip() + "\n" + body + "\n"
