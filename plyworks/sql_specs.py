"""Reference SQL queries that specify what the reports compute, in the DuckDB dialect.

Each package keeps its specs in a `sql` directory. They favour clarity over scalability, and the
tests validate the Spark jobs against them. A line such as `-- uses: parsed_games` declares a
dependency on another spec; `assembled_records as pgn_records` substitutes a spec for a table.
"""

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


def spec_files(*extra_roots: Path) -> dict[str, Path]:
    """Map spec names to SQL files in this library and in any extra roots with the same layout."""
    roots = (PACKAGE_ROOT, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_spec(name: str, *extra_roots: Path) -> str:
    """Build a spec's query over the data directory's tables, with its dependencies as CTEs."""
    spec_paths = spec_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str, alias: str) -> None:
        sql = spec_paths[spec_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                dep_name, _, dep_alias = dependency.partition(" as ")
                add_cte(dep_name, dep_alias or dep_name)
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
