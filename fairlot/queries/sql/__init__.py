"""Query results stated in DuckDB SQL over the tables of a data folder, as a check that shares no code with them.

Each file is named for what it computes. It may select from other files by their names.
"""

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    entries = (
        entry
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def names() -> list[str]:
    """The names of all statements."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    used = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    return [
        *(
            source
            for other in used
            if other in _load_sql_files()
            for source in _resolve_dependencies(other)
        ),
        name,
    ]


def build_statement(name: str) -> str:
    """A self-contained statement, the files that it builds on included as common table expressions."""
    parts = ",\n".join(
        f"{part} AS (\n{_load_sql_files()[part]})"
        for part in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {parts}\nSELECT * FROM {name}"
