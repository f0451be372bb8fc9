"""Reference SQL (DuckDB dialect) stating what each job returns, used as its test.

Each ``<job>.sql`` is one SELECT over the raw tables registered as views under
their own names. Shared steps live in ``_<fragment>.sql`` files; a first line
``-- uses: a, b`` makes the loader prepend those fragments as common table
expressions, resolving their own ``-- uses:`` lines first.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))


def _read(name: str) -> tuple[list[str], str]:
    path = HERE / (f"_{name}.sql" if (HERE / f"_{name}.sql").exists() else f"{name}.sql")
    text = path.read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        deps, _ = _read(n)
        _order(deps, seen)
        seen.append(n)
    return seen


def load(name: str) -> str:
    """The full SQL of job ``name`` with its fragments inlined as CTEs."""
    uses, body = _read(name)
    fragments = _order(uses, [])
    if not fragments:
        return body
    ctes = ",\n".join(f"{f} AS (\n{_read(f)[1]}\n)" for f in fragments)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
