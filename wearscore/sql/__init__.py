"""DuckDB SQL stating what each flat-table job returns, used to test the jobs.

Each ``<name>.sql`` file holds one SELECT. A header line ``-- uses: a, b``
names the other files it reads as common table expressions, and
``-- alias: x = y`` makes file ``y`` serve under the name ``x`` (to run the
same windowing SQL under a different configuration). :func:`sql_for` inlines
the dependencies, in order, into one statement over the tables registered as
views under their own names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent


@cache
def _read(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _header(text: str, key: str) -> list[str]:
    out: list[str] = []
    for m in re.finditer(rf"^--\s*{key}:\s*(.+)$", text, re.M):
        out += [x.strip() for x in m.group(1).split(",") if x.strip()]
    return out


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def sql_for(name: str) -> str:
    """One DuckDB statement computing ``name`` from the base tables."""
    aliases = {}
    for pair in _header(_read(name), "alias"):
        k, v = (x.strip() for x in pair.split("="))
        aliases[k] = v
    order: list[str] = []

    def visit(cte: str) -> None:
        if cte in order:
            return
        source = aliases.get(cte, cte)
        for dep in _header(_read(source), "uses"):
            visit(dep)
        order.append(cte)

    for dep in _header(_read(name), "uses"):
        visit(dep)
    ctes = [f"{c} AS (\n{_body(_read(aliases.get(c, c)))}\n)" for c in order]
    body = _body(_read(name))
    if ctes and body.upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    return (f"WITH {', '.join(ctes)}\n{body}" if ctes else body) + "\n"
