"""Reference implementations of the reports in DuckDB SQL.

Each `.sql` file sits next to the code it describes, and the tests compare their results. The queries run only on
small data, never in a job. A `-- uses: a, b` line makes other SQL files available as CTEs.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_sql_names() -> set[str]:
    return set(_read_sql_files())


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for dependency in line.split(", ")
    ]
    graph = {name: dependencies}
    for dependency in dependencies:
        graph |= _build_dependency_graph(dependency)
    return graph


def load_sql(name: str) -> str:
    """Build a self-contained query over a data folder's tables, with its dependencies included as CTEs."""
    sorted_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
