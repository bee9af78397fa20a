"""Reference queries in DuckDB SQL, used to validate job output.

Each query is named after its job and stored in the ``sql`` directory next to it. Files whose names
start with an underscore are fragments, which other files include as ``{{name}}``.
"""

import re
from functools import cache
from importlib.resources import files


def sql_definitions() -> dict[str, str]:
    """Return the expanded reference queries by job name. They read from views named after the tables."""
    return {
        name: expand_sql(sql)
        for name, sql in sorted(_load_sql_files().items())
        if not name.startswith("_")
    }


def expand_sql(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its fragment as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{expand_sql(_load_sql_files()['_' + match[1]])})",
        statement,
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in ("plans", "streaming")
        for path in (files("ridegauge") / package / "sql").iterdir()
    }
