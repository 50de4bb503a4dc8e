"""Reference DuckDB SQL that the tests use to cross-check query results.

Each statement is stored as `sql/<name>.sql` in the package of its query. A line such as
`-- uses: silver_movies, silver_ratings` declares the other statements that it reads as tables.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all statements by name, adding dependencies as CTEs so each needs only input tables."""
    folders = [Path(__file__).parent, *extra_folders]
    sql_files = (
        path for folder in folders for path in sorted(folder.glob("*/sql/*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in sql_files}

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return [*(cte for dep in deps for cte in resolve_deps(dep)), name]

    def build_statement(name: str) -> str:
        ctes = (
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in dict.fromkeys(resolve_deps(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
