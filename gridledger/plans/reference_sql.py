"""Reference SQL (DuckDB dialect) that states what several queries return.

Each ``sql/<name>.sql`` file reads the input tables by name. A file may
include another as a subquery with ``{{other_name}}``. The tests run these
statements over the same Parquet tables and compare them with the Spark
queries.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def reference_names() -> list[str]:
    """Names of the queries that have a reference statement (include-only parts excluded)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("part_"))
