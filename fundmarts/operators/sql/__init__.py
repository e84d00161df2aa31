"""Independent DuckDB SQL for the queries whose result SQL can state.

Each ``<name>.sql`` file holds one SELECT over the raw tables and over other
queries referred to by name. :func:`oracle_sql` inlines the queries a file
refers to as common table expressions, in dependency order, so the result is
one statement that runs over the ten raw tables registered as views.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent


@cache
def _texts() -> dict[str, str]:
    return {p.stem: p.read_text().strip() for p in sorted(_DIR.glob("*.sql"))}


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip().rstrip(";")


def _deps(name: str) -> list[str]:
    body = _body(_texts()[name])
    return [d for d in _texts() if d != name and re.search(rf"\b{d}\b", body)]


def oracle_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n):
            if d not in order:
                visit(d)
        if n not in order and n != name:
            order.append(n)

    visit(name)
    body = _body(_texts()[name])
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_texts()[d])}\n)" for d in order)
    if re.match(r"(?i)with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Oracle SQL for every query that has a ``.sql`` file."""
    return {name: oracle_sql(name) for name in _texts()}
