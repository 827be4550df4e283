"""The SQL that states what a query computes, in DuckDB's dialect. The tests compare the two.

A query's statement is ``sql/<its name>.sql`` beside its module. It may read the relations that the
files in ``core/sql`` define, such as ``valid_trips``, as if they were tables. A first line
such as ``-- let ride_events = logged_events`` makes all of those read one relation for another.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "core" / "sql"


def get_query_sql(query: Callable) -> str | None:
    """One self-contained statement for a query, or None if SQL cannot state its result."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_relations(path.read_text("utf-8")) if path.exists() else None


def with_shared_relations(statement: str) -> str:
    """The statement, preceded by the definitions of the shared relations that it reads."""
    shared = {
        path.stem: path.read_text("utf-8") for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    for name, stand_in in re.findall(r"\A-- let (\w+) = (\w+)", statement):
        shared[name] = f"SELECT * FROM {stand_in}\n"
    needed: dict[str, str] = {}

    def include(text: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", text):
            if name in shared:
                definition = shared.pop(name)
                include(definition)
                needed[name] = definition

    include(statement)
    if not needed:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{text})" for name, text in needed.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"
