"""Reference SQL (DuckDB dialect) for the named queries.

Each ``<name>.sql`` beside this module states what the query of that name
returns, over the stored tables registered as views under their own names.
``{{other}}`` inside a file is replaced by the SQL of ``other.sql`` as a
subquery, so shared steps are written once.  The test suite runs these
statements in DuckDB and compares the results with the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The expanded SQL statement for query ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)).rstrip().rstrip(";") + ")", text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
