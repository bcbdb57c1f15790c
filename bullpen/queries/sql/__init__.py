"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file holds one query over the raw tables or over other
named queries.  A first line ``-- needs: a, b`` names the queries it reads;
``reference_sql(name)`` inlines them as common table expressions so the
result is one statement over the four raw tables.  Tests run these with
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _body(name: str) -> tuple[list[str], str]:
    text = (HERE / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
        return needs, rest.strip().rstrip(";")
    return [], text.strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained DuckDB statement for query ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS q"
