"""Reference SQL of the queries, for testing them against an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect) what the
query of the same name returns, over views named after the stored tables.
``{{name}}`` inside a file stands for the query ``name`` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``, with nested queries expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _PLACEHOLDER.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body).strip()


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every query that has a file."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
