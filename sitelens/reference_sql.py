"""Reference SQL (DuckDB dialect) that states what some queries return.

Each statement lives in a `.sql` file beside the code that computes the same
result, named for what it computes. A statement reads the raw exports
(`web_events`, `search_urls`, `search_site`, `export_log`) and may read the
results of other statements by their names; `reference_sql` prepends those,
and the ones they read in turn, as common table expressions, so every
returned statement reads only the raw exports. Tests run the statements in
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_PACKAGES = ("sitelens.operators", "sitelens.plans", "sitelens.streaming")


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    found = {}
    for pkg in _PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                found[f.name[:-4]] = f.read_text(encoding="utf-8").strip().rstrip(";")
    return found


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(_files())


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def _reads(name: str) -> list[str]:
    """Other statements that `name` reads as tables."""
    code = re.sub(r"'[^']*'", "''", _body(_files()[name]))
    code = re.sub(r"--[^\n]*", "", code)
    return [other for other in _files() if other != name and re.search(rf"\b{other}\b", code)]


def _order(name: str) -> list[str]:
    """Statements `name` depends on, each after the ones it reads."""
    seen: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        for dep in _reads(n):
            if dep in path:
                raise ValueError(f"reference statements read each other: {path + (dep,)}")
            if dep not in seen:
                visit(dep, path + (dep,))
                seen.append(dep)

    visit(name, (name,))
    return seen


def reference_sql(name: str) -> str:
    """A self-contained statement for `name` over the raw exports."""
    deps = _order(name)
    body = _body(_files()[name])
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(_files()[d])}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        rest = body[5:]
        if rest[:10].upper() == "RECURSIVE ":
            return f"WITH RECURSIVE {ctes},\n{rest[10:]}"
        return f"WITH {ctes},\n{rest}"
    return f"WITH {ctes}\n{body}"
