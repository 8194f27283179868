"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``.sql`` file beside an operator states in plain SQL what one job
returns, over the shop's tables registered as views under their own names.
Jobs whose output is random (noise) or depends on a hash (Bloom filters)
have no reference SQL; their tests check laws and distributions instead.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def load(package: str, name: str) -> str:
    """The text of ``<package>/sql/<name>.sql`` inside this library."""
    return (_ROOT / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
