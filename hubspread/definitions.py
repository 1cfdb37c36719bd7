"""Load the reference SQL definitions stored alongside the queries.

Each `<name>.sql` file defines an expected result in plain DuckDB SQL over the input tables, independently of the
Spark plan, and the tests compare the two. A file declares dependencies on other definitions by listing them on a
line that starts with `-- uses:`.
"""

from collections.abc import Iterator
from pathlib import Path

_USES_PREFIX = "-- uses:"


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files under the package and `extra_dirs`, keyed by file stem."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_dirs)
        for path in root.rglob("*.sql")
    }


def build_definition_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies included as CTEs."""
    sql_by_name = {
        stem: path.read_text(encoding="utf-8")
        for stem, path in find_definition_files(*extra_dirs).items()
    }
    cte_names = dict.fromkeys(_resolve_dependencies(name, sql_by_name))
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql_by_name[cte]})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> Iterator[str]:
    for line in sql_by_name[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                yield from _resolve_dependencies(dependency.strip(), sql_by_name)
    yield name
