"""Registry of named queries: every public ``(spark, location)`` function in the query modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybrief.analysis import queries as analyses
from daybrief.jobs import queries as jobs
from daybrief.models import queries as models
from daybrief.network import queries as network
from daybrief.plans import queries as reports
from daybrief.plans import steps
from daybrief.sketches import queries as sketches
from daybrief.streaming import queries as streams

_MODULES = (reports, steps, jobs, analyses, network, sketches, models, streams)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
