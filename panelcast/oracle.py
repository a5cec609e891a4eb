"""Reference SQL of the jobs, for DuckDB over the input tables as views.

Each ``panelcast/sql/<job>.sql`` states what one job returns in plain SQL,
independently of the Spark plan, so tests can compare the two. Shared steps
live in ``panelcast/sql/_<step>.sql`` and are spliced in as common table
expressions with ``-- include: <step>`` lines.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    return resources.files("panelcast").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _expand(text: str, seen: set[str] | None = None) -> tuple[list[str], str]:
    """Return the include chain (dependencies first) and the body without include lines."""
    seen = set() if seen is None else seen
    ctes: list[str] = []
    for dep in _INCLUDE.findall(text):
        if dep in seen:
            continue
        sub_ctes, body = _expand(_read(f"_{dep}"), seen)
        for c in sub_ctes:
            if c not in ctes:
                ctes.append(c)
        seen.add(dep)
        ctes.append(f"{dep} AS (\n{body.strip()}\n)")
    return ctes, _INCLUDE.sub("", text)


def sql_for(job: str) -> str:
    ctes, body = _expand(_read(job))
    if not ctes:
        return body.strip()
    return "WITH " + ",\n".join(ctes) + "\n" + body.strip()


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files("panelcast").joinpath("sql").iterdir():
        name = f.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = sql_for(name[:-4])
    return out
