"""DuckDB statements that state what several queries return.

They are independent restatements used to test the Spark jobs: each runs over
the raw tables registered as views under their own names. A file may start with
``-- uses: a, b`` to read the result of other statements as named relations.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def _raw(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def statement(name: str) -> str:
    """The standalone statement for ``name``, with the statements it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_raw(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _raw(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d).strip().rstrip(';')}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{body}\n)\nSELECT * FROM __result"
