"""Load reference SQL, stored in `sql/<function name>.sql` next to each query that plain SQL can express.

The statements use the DuckDB dialect and read views named after the input tables. They document the queries and
let tests validate the results against a second engine.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the query's equivalent SQL, or None if it has none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
