"""Reference implementations of the jobs in plain DuckDB SQL, over views of the input tables.

The statements are not written for scale and share no code with the jobs, so they serve as an independent check and a
compact specification of the results. In a SQL file, ``{{name}}`` inlines another file as a subquery.
"""

import re
from importlib.resources import files


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def get_statement(name: str) -> str:
    """Load the named query and recursively expand its placeholders into subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_statement(match[1])})", template
    )
