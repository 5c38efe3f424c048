"""Reference SQL of the queries, for testing the Spark plans against DuckDB.

Each ``sql/<name>.sql`` file states in plain SQL what one query returns, over
the bronze tables (as views named like the tables) and over other queries,
which it names like tables. :func:`reference_sql` inlines those as common
table expressions, giving one self-contained statement per query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _sources() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)


def _deps(name: str) -> list[str]:
    body = _strip_comments(_sources()[name])
    return [other for other in _sources() if other != name and re.search(rf"\b{other}\b", body)]


def _order(name: str, seen: list[str]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def names() -> list[str]:
    return list(_sources())


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the bronze views."""
    chain: list[str] = []
    _order(name, chain)
    ctes = [f"{dep} AS (\n{_strip_comments(_sources()[dep]).strip()}\n)" for dep in chain[:-1]]
    body = _strip_comments(_sources()[name]).strip()
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
