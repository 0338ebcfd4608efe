"""Load this package's .sql files as self-contained DuckDB statements over views named after the tables.

A file whose first line is `-- with: a, b` depends on a.sql and b.sql, and can query them as tables.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path
from string import Template

from ballotmill import vocabulary as V
from ballotmill.functions.text import WHITE_SPACE

_SQL_CONSTANTS = {
    "list": f"'{V.LIST}'",
    "const": f"'{V.CONST}'",
    "domestic": f"'{V.DOMESTIC}'",
    "outside": f"'{V.OUTSIDE}'",
    "white_space": "concat("
    + ", ".join(f"chr({ord(char)})" for char in WHITE_SPACE)
    + ")",
}


def load_sql_statements() -> dict[str, str]:
    """Return each file's SQL statement keyed by file stem, with its dependencies inlined as CTEs."""
    files = Path(__file__).parent.rglob("*.sql")
    sql_by_name = {
        file.stem: Template(file.read_text(encoding="utf-8")).safe_substitute(
            _SQL_CONSTANTS
        )
        for file in files
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        header_match = re.match(r"-- with: (.+)", sql_by_name[name])
        direct_deps = header_match.group(1).split(", ") if header_match else []
        return {name: direct_deps} | {
            node: deps
            for dep in direct_deps
            for node, deps in build_dependency_graph(dep).items()
        }

    def build_statement(name: str) -> str:
        ctes = (
            f"{dep} AS (\n{sql_by_name[dep]})"
            for dep in TopologicalSorter(build_dependency_graph(name)).static_order()
        )
        return f"WITH RECURSIVE {', '.join(ctes)}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
