"""Reference SQL (DuckDB dialect) stating what some jobs return, for cross-checking them.

Each file is named after the job it restates and reads the landed tables as views named like
the tables (shoppers, reviews, ...).
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The statement for `name`. A first line `-- uses: a b` makes the named statements available
    to it as common table expressions, so reports can build on the star-schema statements."""
    text = _text(name)
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return text
    parts = [f"{dep} AS (\n{load(dep)}\n)" for dep in first[len("-- uses:"):].split()]
    body = "\n".join(text.splitlines()[1:]).lstrip()
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(parts) + ",\n" + body[5:]
    return "WITH " + ",\n".join(parts) + "\n" + body


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
