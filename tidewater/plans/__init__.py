"""The jobs: one function per report or table, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Most jobs also expose a ``*_frame`` form that takes DataFrames instead, so the
same logic runs on tables read from anywhere.

Where a job's result can be stated in plain SQL, that SQL sits in ``sql/`` as
``<job>.sql`` and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The plain-SQL statement of job ``name`` (``sql/<name>.sql``)."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def sql_statement_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
