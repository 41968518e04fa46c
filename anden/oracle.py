"""Reference SQL (DuckDB dialect) stating what jobs return, for tests.

Each job module keeps its SQL beside the job code as top-level constants
named ``<JOB>_SQL``; this gathers them by job name. The SQL reads the input
tables as views named after them.
"""

from __future__ import annotations

from importlib import import_module

_MODULES = ("anden.plans.timetable", "anden.plans.shapes", "anden.plans.realtime", "anden.plans.static_feed",
            "anden.plans.service", "anden.plans.tracks", "anden.plans.network")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in _MODULES:
        module = import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
