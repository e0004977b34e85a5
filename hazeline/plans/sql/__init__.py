"""Reference DuckDB SQL that defines each query's expected result over a data directory's tables.

The statements build every joined pair and use one window per series. They are far too slow for
large datasets, but are easy to review and share no code with the queries under test. Each file is
named after its query, and a ``$name`` placeholder expands to the statement in another file. Files
whose names start with an underscore are shared fragments rather than queries.
"""

import re
from importlib.resources import files


def get_expected_sql(name: str) -> str:
    """Return a query's reference SQL with all placeholders expanded recursively."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{get_expected_sql(match[1])})", template
    )


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (file.name for file in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in file_names if name.endswith(".sql") and name[0] != "_"
    )
