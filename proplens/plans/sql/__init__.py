"""DuckDB SQL stating what some jobs return, over the tables as views.

Each file is named after the job it describes.  The tests run the job on
Spark and the SQL on DuckDB over the same Parquet files and compare rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
