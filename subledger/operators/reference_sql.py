"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``sql/<query>.sql`` file computes one query's result from the tables,
registered as views under their own names.  A file may name another query's
result as ``{{query}}``; it is replaced by that query's SQL in parentheses.
Some read built marts as tables of their own names.
"""

from __future__ import annotations

import os
import re

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def reads_marts(sql: str) -> bool:
    """Whether a statement needs built marts beside the stored tables."""
    return re.search(r"\bmart_\w+", sql) is not None


def reference_sql_all(stored_tables_only: bool = False) -> dict[str, str]:
    """Every query's SQL, or only that of the queries which read nothing but stored tables."""
    found = {fn[:-4]: reference_sql(fn[:-4]) for fn in sorted(os.listdir(_SQL_DIR)) if fn.endswith(".sql")}
    return {k: v for k, v in found.items() if not (stored_tables_only and reads_marts(v))}
