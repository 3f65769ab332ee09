"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each ``<job>.sql`` file reads the source tables as views named after them and
takes the reporting date from the ``{as_of}`` placeholder.
"""

from __future__ import annotations

import datetime as _dt
from pathlib import Path

from lifemart.config import DEFAULT_AS_OF

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str, as_of=DEFAULT_AS_OF) -> str:
    """The reference query for job ``name`` at reporting date ``as_of``."""
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("{as_of}", f"DATE '{day.isoformat()}'")
