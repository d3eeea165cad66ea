"""DuckDB SQL that states the result of some jobs, for cross-checking.

Each ``sql/<name>.sql`` file beside this module computes one job's result
from the raw tables registered as views under their names. A file whose
first line reads ``-- needs: a, b`` uses the results of the named files
(jobs, or shared parts under ``sql/parts/``), which are supplied as common
table expressions.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
NEEDS = "-- needs:"


def _text(name: str) -> str:
    """A job's SQL, or a shared part (``sql/parts/``) that jobs build on."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / "parts" / f"{name}.sql"
    return path.read_text().strip().rstrip(";")


def _needs(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith(NEEDS):
        return []
    return [n.strip() for n in first[len(NEEDS):].split(",") if n.strip()]


def compose(name: str) -> str:
    """The SQL of ``name`` with the results it needs as common table expressions."""
    text = _text(name)
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_text(n)):
            visit(dep)
            if dep not in order:
                order.append(dep)

    visit(name)
    if not order:
        return text
    ctes = ",\n".join(f"{dep} AS (\n{_text(dep)}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def oracle_queries() -> dict[str, str]:
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
