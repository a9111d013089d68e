"""Reference SQL, kept beside the plans as ``.sql`` files named for what they compute.

Each file is plain SQL over the landed tables registered as views under their
own names (``signal_history``, ``position_messages``, ``batch_centers``,
``start_centers``). It states the result of a query independently of how the
Spark plan computes it, and the tests compare the two with DuckDB.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
