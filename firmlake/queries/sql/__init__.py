"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

Each file contains one statement over the input tables and is named after its result. A statement can reference
another file's result by name after declaring the dependency in a ``-- uses: a, b`` comment. A ``{name}``
placeholder inlines the full statement instead, so it runs against any tables that the file has redefined.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def statements(*extra_folders: Path) -> dict[str, str]:
    """Return self-contained SQL statements keyed by name, with their dependencies included as CTEs."""
    files = [
        path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    ]
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in files}
    dependencies = {
        name: re.findall(r"\w+", " ".join(re.findall("-- uses:(.*)", sql)))
        for name, sql in sql_by_name.items()
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        return {name: dependencies[name]} | {
            node: deps
            for dep in dependencies[name]
            for node, deps in build_dependency_graph(dep).items()
        }

    def build_statement(name: str) -> str:
        ctes = [
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in TopologicalSorter(
                build_dependency_graph(name)
            ).static_order()
        ]
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
        return re.sub(
            r"(?<=\()\{(\w+)\}(?=\))",
            lambda match: build_statement(match[1]),
            statement,
        )

    return {name: build_statement(name) for name in sql_by_name}
