"""DuckDB statements that state independently what some operators return.

Each ``<name>.sql`` reads the tables as views named after them; the tests run
the statement and the operator over the same Parquet files and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all statements shipped with the package."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
