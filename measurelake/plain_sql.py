"""Reference SQL queries that define each job's expected output.

Most jobs have a ``.sql`` file of the same name next to their code. It implements the same logic as
directly as possible, with no regard for scale, and the tests compare the two. The queries run on
DuckDB in a UTC session, with the input tables as views. ``${name}`` expands to another file's query.
Non-deterministic columns, such as the processing time, are omitted.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_sql_names() -> list[str]:
    return sorted(_find_sql_files())


def load_sql(name: str) -> str:
    """Load ``<name>.sql``, recursively inlining the queries it references."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
