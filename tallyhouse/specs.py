"""Executable specifications: each job's expected output, written in plain DuckDB SQL.

``<job>.sql`` sits next to the job's module and may use the shared definitions in ``terms.sql``.
The queries favor clarity over performance, and the tests compare each job's output against them.
If part of a result is unspecified, such as a generated ID or an estimate, a differently named
file specifies the rest.
"""

from pathlib import Path

from tallyhouse.jobs import JOBS

PACKAGE_DIR = Path(__file__).parent


def load_sql_statement(name: str, directory: Path = PACKAGE_DIR) -> str:
    """Load ``<name>.sql`` from anywhere under ``directory`` and prepend the shared definitions."""
    [file] = directory.rglob(f"{name}.sql")
    terms, query = (
        path.read_text(encoding="utf-8") for path in (PACKAGE_DIR / "terms.sql", file)
    )
    return f"{terms}SELECT * FROM (\n{query})"


def load_specifications(directory: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load the SQL statements that specify a job's full output, keyed by job name."""
    job_names = [
        file.stem for file in sorted(directory.rglob("*.sql")) if file.stem in JOBS
    ]
    return {name: load_sql_statement(name, directory) for name in job_names}
