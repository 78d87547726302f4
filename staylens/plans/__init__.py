"""Named reports and jobs.

Each public function takes ``(spark, base_dir, ...)``, reads the tables it
needs from ``base_dir`` and returns a lazy DataFrame (jobs that write tables
also return their main result).  Where a report can be stated in plain SQL,
a ``<report>.sql`` file beside its module holds that statement; the test
suite runs it in DuckDB over the same Parquet files and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of report ``name`` (DuckDB dialect)."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all reports that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
