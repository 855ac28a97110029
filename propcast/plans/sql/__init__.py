"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the stored tables as
views under their own names.  Tests run it beside the Spark job and compare.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
