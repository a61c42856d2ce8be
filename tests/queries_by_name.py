"""Look up a job function by its query name in the plans modules."""

from __future__ import annotations

from lakeforge.plans import documents, fleet, gold, silver

MODULES = (silver, gold, fleet, documents)


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)
