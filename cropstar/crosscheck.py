"""Reference SQL for the queries, used to validate Spark results against DuckDB.

Statements are stored in each package's ``sql`` directory. A ``{{package/name}}`` placeholder includes another one.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_sql(path: str) -> str:
    """Load the SQL statement ``package/name``, recursively expanding includes as subqueries."""
    package, name = path.split("/")
    sql = (
        files(f"cropstar.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match[1])})", sql)
