"""Reference SQL (DuckDB dialect) stating what some reports return, one ``sql/<report>.sql`` file each.

Each file reads the tables as views named after them and uses the same default parameters
as :mod:`cardrecon.jobs`.  The test suite runs them in DuckDB and compares with Spark.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of report name to its reference SQL text."""
    folder = resources.files(__package__).joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
