"""Reference implementations of the queries in DuckDB SQL, used by tests to verify the Spark jobs.

Each statement is in a `sql` directory next to the code it describes, and favors clarity over
scalability. A `{{name}}` placeholder expands to the statement in `name.sql`.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def has_statement(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def statement(name: str) -> str:
    """Return the SQL with placeholders expanded. It queries views named after the input tables."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{statement(match[1])}", template)
