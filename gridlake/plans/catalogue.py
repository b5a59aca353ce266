"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridlake.plans.audit import queries as audit
from gridlake.plans.demand import queries as demand
from gridlake.plans.generation import queries as generation
from gridlake.plans.ingest import queries as ingest
from gridlake.plans.installations import queries as installations
from gridlake.plans.layers import queries as layers
from gridlake.plans.models import queries as models
from gridlake.plans.spatial import queries as spatial
from gridlake.plans.weather import queries as weather

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    layers,
    audit,
    demand,
    generation,
    weather,
    installations,
    spatial,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
