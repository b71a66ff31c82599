"""DuckDB SQL that states what each report returns, over tables registered under their own names.

The statements use the reports' default parameters. They are written against
the nested export directly (``unnest`` in DuckDB), independently of the Spark
code, and serve as executable specifications in the test suite.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
