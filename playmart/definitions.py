"""Plain SQL statements of what the queries return, for DuckDB over the archive's tables.

They are written for clarity rather than scale and share no code with the queries, so the tests
can hold one against the other. A query's statement is ``sql/<its name>.sql`` beside its module.
Relations that several statements read, such as ``sessions``, are in ``playmart/sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def get_query_sql(query: Callable) -> str | None:
    """The query's statement, complete with the shared relations it reads; None if it has none."""
    file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return prepend_shared_ctes(file.read_text()) if file.exists() else None


def prepend_shared_ctes(statement: str) -> str:
    """The statement preceded by the shared relations that it reads, directly or not."""
    relations: dict[str, str] = {}

    def gather(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if (
                name not in relations
                and (file := _SHARED_SQL_DIR / f"{name}.sql").exists()
            ):
                gather(file.read_text())
                relations[name] = file.read_text()

    gather(statement)
    if not relations:
        return statement
    named = ",\n".join(f"{name} AS (\n{text})" for name, text in relations.items())
    return f"WITH {named}\nSELECT * FROM (\n{statement}\n)"
