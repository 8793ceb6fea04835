"""Every ready-made job by name, with its reference SQL where the result can be stated exactly.

A job is ``job(spark, data_dir) -> DataFrame``. The reference SQL of job ``name`` is the module
constant ``NAME_SQL`` beside it, written for DuckDB over the same tables as views.
"""

from __future__ import annotations

from types import ModuleType

from blotter.plans import checks, cleaning, deliveries, explore, patterns, reports, runs, streams

MODULES: list[ModuleType] = [checks, cleaning, reports, explore, patterns, deliveries, streams, runs]


def jobs() -> dict:
    """Job name -> job function, for every public job of the plan modules."""
    out = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", []):
            out[name] = getattr(module, name)
    return out


def reference_sql() -> dict:
    """Job name -> reference SQL, for the jobs that have one."""
    out = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", []):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                out[name] = sql
    return out
