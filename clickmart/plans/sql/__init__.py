"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``<report>.sql`` file is the body of one report over the raw tables
``visitor_events``, ``item_properties`` and ``category_tree``; unless it
starts with ``-- standalone`` it follows the shared ``staged_marts.sql``
prelude, which defines the staged tables and marts as CTEs. Tests run
these against DuckDB and compare with the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "staged_marts"
_STANDALONE = "-- standalone"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    ]
    return sorted(n for n in names if n != _PRELUDE)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL of one report."""
    body = _read(name)
    if body.startswith(_STANDALONE):
        return body
    return _read(_PRELUDE).rstrip() + "\n" + body


def prelude() -> str:
    """The shared CTE prelude (staged tables and marts over the raw tables)."""
    return _read(_PRELUDE)
