"""Reference implementations of the queries in DuckDB SQL, used to verify results independently.

The SQL follows the business rules literally and is not designed to scale: it builds the enriched
orders, sorts entire groups and compares all pairs. ``sql/<query>.sql`` may reference the views in
``sql/views`` and call the snippets in ``sql/snippets`` with the syntax ``{snippet argument}``.

No job uses these files. They are read from a source checkout and are not installed.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_SNIPPET_CALL = re.compile(r"\{(\w+) ([^{}]*)\}")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(_read_sql_files(_SQL_DIR))


def get_query_sql(query_name: str) -> str:
    """Return the query as a single SQL statement over views named after the raw tables."""
    return render_sql((_SQL_DIR / f"{query_name}.sql").read_text("utf-8"))


def render_sql(select_sql: str) -> str:
    """Expand the snippets in a ``SELECT`` and prepend the views it depends on as CTEs."""
    views = _read_sql_files(_SQL_DIR / "views")
    snippets = _read_sql_files(_SQL_DIR / "snippets")
    ctes: dict[str, str] = {}

    def expand(sql: str) -> str:
        while _SNIPPET_CALL.search(sql):
            sql = _SNIPPET_CALL.sub(
                lambda match: snippets[match[1]].replace("$1", match[2]), sql
            )
        for token in re.findall(r"\w+", sql):
            if token in views and token not in ctes:
                ctes[token] = expand(views[token])
        return sql

    result = expand(select_sql)
    cte_clauses = [
        f"{name} AS (\n{sql}\n)" for name, sql in {**ctes, "result": result}.items()
    ]
    return "WITH " + ",\n".join(cte_clauses) + "\nSELECT * FROM result"


def _read_sql_files(directory) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8").strip()
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    }
