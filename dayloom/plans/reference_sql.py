"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each ``sql/<name>.sql`` states in plain SQL what job ``<name>`` returns; the tests compare
the Spark job with it. ``{{other}}`` inside a file stands for the text of ``other.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL of ``name`` with every ``{{other}}`` expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
