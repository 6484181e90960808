"""DuckDB statements that state what each job returns, used to check the Spark jobs.

Each ``<name>.sql`` file computes one job's result from the raw tables,
registered as views under their own names.  Shared pieces are common table
expressions in their own files; a ``-- needs: a, b`` line names them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)
_CTE_START = re.compile(r"^\s*\w+\s+AS\s*\(", re.IGNORECASE)


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _needs(text: str) -> list[str]:
    found = _NEEDS.search(text)
    return [n.strip() for n in found.group(1).split(",")] if found else []


def _fragments(name: str, seen: list[str]) -> None:
    for need in _needs(_text(name)):
        if need not in seen:
            _fragments(need, seen)
            seen.append(need)


@cache
def statement(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    order: list[str] = []
    _fragments(name, order)
    parts = [_body(_text(n)) for n in order]
    query = _body(_text(name))
    if _CTE_START.match(query):
        parts.append(query)
        return "WITH " + ",\n".join(parts[:-1] + [parts[-1]])
    if parts:
        return "WITH " + ",\n".join(parts) + "\n" + query
    return query


def available() -> list[str]:
    """Names of the jobs that have a statement (fragments excluded)."""
    names = []
    for path in sorted(_HERE.glob("*.sql")):
        body = _body(path.read_text())
        if not _CTE_START.match(body) or re.search(r"\)\s*SELECT", body, re.IGNORECASE):
            names.append(path.stem)
    return names
