"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<name>.sql`` file computes the same result as the report of that
name, directly over the input tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text for report ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
