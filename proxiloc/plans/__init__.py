"""Reports and jobs over a folder of tables, each a function of ``(spark, data_dir)``.

Beside them, ``sql/NAME.sql`` states in DuckDB SQL what report ``NAME``
returns, over views named after the tables; the test suite compares each
report with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement of what report ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the reports that come with a DuckDB statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
