"""Reference SQL for the queries, used to cross-check their results in DuckDB.

Each file in `sql/` defines one result as simply as possible, without regard for scale. It can
reference another file's result by that file's name, or use `(@name)` to inline it as a subquery
that is re-evaluated against the table definitions in scope at that point.
"""

import re
from functools import cache
from importlib.resources import files

from groundswell.queries.context import DEFAULT_PARAMETERS, QueryParameters


@cache
def _texts() -> dict[str, str]:
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text("utf-8")
        for sql_file in sql_files
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_texts())


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    dependencies = {}
    for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", _texts()[name]):
        if relation in _texts():
            dependencies |= {
                **_resolve_dependencies(relation),
                relation: _texts()[relation],
            }
    return dependencies


def _to_sql_literals(params: QueryParameters) -> list[str]:
    values = (
        params.settings.series_start,
        params.settings.blocklist,
        f"{params.quota.salt}:",
    )
    return ["'{}'".format(str(value).replace("'", "''")) for value in values]


def render_statement(name: str, params: QueryParameters = DEFAULT_PARAMETERS) -> str:
    """Render a self-contained SQL statement that reads from views named after the tables.

    The SQL files hard-code the default series start, blocklist and salt. These literals are
    replaced with the values in `params`.
    """
    ctes = {**_resolve_dependencies(name), name: _texts()[name]}
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    cte_sql = re.sub(
        r"\(@(\w+)\)", lambda match: f"({render_statement(match[1])})", cte_sql
    )
    for default, replacement in zip(
        _to_sql_literals(DEFAULT_PARAMETERS), _to_sql_literals(params), strict=True
    ):
        cte_sql = cte_sql.replace(default, replacement)
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
