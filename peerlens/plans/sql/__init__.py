"""What each job returns under the default study, stated in plain SQL for DuckDB.

The statements favour being obviously right over being fast: they use whole-group windows and
all-pairs joins where the jobs can't. The tests compare every job with its statement. They read
the input tables under their own names, and the definitions in ``_common.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

# DuckDB divides decimals in floating point, so two shorthands are spelled out in integers.
_MACROS = {
    r"exact_mean\(([\w.]+)\)": (
        r"round(((sum(\1) * 100000000)::HUGEINT // count(\1))::BIGINT * 0.00000001, 7)"
        r"::DECIMAL(16, 7)"
    ),
    r"percent_change\(([\w.]+), ([\w.]+)\)": (
        r"coalesce(round((((\2 - \1)::DECIMAL(38, 7) * 100000000000)::HUGEINT"
        r" // nullif((\1::DECIMAL(38, 7) * 10000000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.01, 1), 0)"
        r"::DECIMAL(20, 1)"
    ),
}


def names() -> list[str]:
    """The results that have a statement."""
    entries = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in entries if name.endswith(".sql") and name[0] != "_"
    )


def build_statement(name: str) -> str:
    """One result's SQL, complete with the common definitions."""
    return with_definitions(_read_sql_file(name))


def with_definitions(query: str) -> str:
    """Make any query that uses the common definitions runnable."""
    query = f"{_read_sql_file('_common')}\nSELECT * FROM (\n{query}\n)"
    for shorthand, spelled_out in _MACROS.items():
        query = re.sub(shorthand, spelled_out, query)
    return query


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
