"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file reads the stored tables as views of the same names.
``-- include: _history`` pulls in the shared definition of the merged bar
history as common table expressions.  Tests run these statements on DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include: "


def load(name: str) -> str:
    """The SQL text of ``<name>.sql`` with its includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        if line.startswith(_INCLUDE):
            lines.append(load(line[len(_INCLUDE):].strip()).rstrip())
        else:
            lines.append(line)
    return "\n".join(lines)


def names() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))
