"""DuckDB statements that state what some queries return, kept beside each query's code.

Each ``<query>.sql`` file lives in the package folder of the module that
computes the query; the tests compare the Spark result with the statement run
by DuckDB over the same Parquet tables (registered as views under their names).
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ["operators", "functions", "sources", "streaming", "plans"]


def expected_sql(name: str) -> str:
    """The text of ``<name>.sql`` from whichever package folder holds it."""
    root = resources.files("classbook")
    for folder in _FOLDERS:
        path = root.joinpath(folder, f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise FileNotFoundError(f"no statement named {name}")


def statement_names() -> list[str]:
    """Every query that has a statement."""
    root = resources.files("classbook")
    names = []
    for folder in _FOLDERS:
        names += [p.name[:-4] for p in root.joinpath(folder).iterdir() if p.name.endswith(".sql")]
    return sorted(names)
