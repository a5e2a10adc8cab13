"""Expected-result SQL for the jobs, as DuckDB-dialect queries over views named
after the tables. The files live in ``eventlens/plans/sql/`` and are named for
what they compute; the test-suite runs them to cross-check the Spark jobs."""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("eventlens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def expected_names() -> list[str]:
    folder = resources.files("eventlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
