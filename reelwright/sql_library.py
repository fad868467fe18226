"""Load the DuckDB SQL reference implementations of the jobs.

Each package keeps its queries in its ``sql`` directory, and the tests compare job results against them.
A query includes another by writing its name in double braces. ``{{a with b=c}}`` includes ``a``, substituting
``c`` wherever it includes ``b``.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)(?: with (\w+)=(\w+))?\}\}")
_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _FILES


def load_sql(name: str, /, **overrides: str) -> str:
    """Return the query ``name`` with all includes expanded. It reads from views named after the input tables."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{load_sql(match[1], **overrides, **({match[2]: match[3]} if match[2] else {}))})"

    return _INCLUDE.sub(
        expand_include, _FILES[overrides.get(name, name)].read_text(encoding="utf-8")
    )
