"""Reference SQL queries that the tests run on DuckDB to verify job output.

Each statement is a file in the `sql` folder next to its job's code. It is written for clarity, not
for scale. A `-- uses: a, b as c` directive makes other statements available to it as CTEs.
"""

import re
from pathlib import Path

_SQL_FOLDERS = tuple(
    Path(__file__).parent / package / "sql" for package in ("plans", "streaming")
)


class StatementRegistry:
    """Registry of SQL statements from the library and any additional folders, keyed by name."""

    def __init__(self, *folders: Path):
        self._files = {
            path.stem: path
            for folder in (*_SQL_FOLDERS, *folders)
            for path in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        """Return the statement as a single query, with its dependencies as CTEs."""
        cte_sql = ",\n".join(
            f"{cte_name} AS (\n{query})"
            for cte_name, query in self._tables_for(name).items()
        )
        return (
            f"WITH {cte_sql}\nSELECT * FROM (\n{self._text(name)})"
            if cte_sql
            else self._text(name)
        )

    def _text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def _uses(self, name: str) -> list[tuple[str, str]]:
        """Return a statement's direct dependencies as (name, alias) pairs. The alias is empty if none is given."""
        directives = re.findall(r"^-- uses: (.+)$", self._text(name), re.MULTILINE)
        return re.findall(r"(\w+)(?: as (\w+))?", ", ".join(directives))

    def _tables_for(self, name: str) -> dict[str, str]:
        ctes: dict[str, str] = {}
        for dependency, alias in self._uses(name):
            # Nest the CTEs of a dependency that aliases its inputs, to avoid name collisions.
            if any(input_alias for _, input_alias in self._uses(dependency)):
                ctes[alias or dependency] = self[dependency]
            else:
                ctes |= self._tables_for(dependency) | {
                    alias or dependency: self._text(dependency)
                }
        return ctes
