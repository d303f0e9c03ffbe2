"""Reference SQL queries that define each job's expected output for the tests.

Each ``<name>.sql`` is stored next to the job's code and contains one DuckDB query over the stored tables. A first-line
directive such as ``-- uses: plate_results, reader_results`` includes other files as CTEs with those names.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"\A-- uses: (.*)")


def list_specifications(*extra_folders: Path) -> list[str]:
    """Return the sorted names of all SQL files in the library and in ``extra_folders``."""
    return sorted(_find_sql_files(extra_folders))


def load_specification(name: str, *extra_folders: Path) -> str:
    """Return the named query as a single statement, with its transitive dependencies as CTEs."""
    sql_files = _find_sql_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", "".join(_USES_DIRECTIVE.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _find_sql_files(extra_folders: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }
