"""DuckDB SQL that states independently what some operators return.

Each ``<name>.sql`` file reads the stored tables as views named ``artists``,
``tracks`` and ``scrobbles`` and computes the report of the same name with
its default parameters. Files that start with ``-- over plays`` continue the
definitions in ``_plays.sql``. The test suite runs them against the same Parquet
files and compares results with the Spark operators.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def load(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return load("_plays") + text if text.startswith("-- over plays") else text
