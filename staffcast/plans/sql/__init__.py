"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file is one SELECT over the raw input tables or over other
fragments named in its ``-- uses:`` line. ``reference_sql(name)`` inlines the
fragments it depends on as common table expressions, giving one statement that
runs against views named after the input tables. The tests run these
statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def _read(name: str) -> tuple[list[str], str]:
    with open(os.path.join(HERE, f"{name}.sql")) as fh:
        text = fh.read()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The self-contained statement for ``name``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _read(n)[0]:
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
