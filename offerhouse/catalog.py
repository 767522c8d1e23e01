"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from offerhouse.enrichment import queries as enrichment
from offerhouse.geo import queries as geo
from offerhouse.history import queries as history
from offerhouse.ingest import queries as ingest
from offerhouse.learning import queries as learning
from offerhouse.models import queries as models
from offerhouse.plans import queries as plans
from offerhouse.quality import queries as quality
from offerhouse.reports import queries as reports
from offerhouse.sketches import queries as sketches


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Collect the modules' own public functions. Each takes a session and a data directory."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    ingest,
    history,
    models,
    plans,
    quality,
    enrichment,
    reports,
    geo,
    sketches,
    learning,
)
