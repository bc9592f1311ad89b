"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stayscope.plans import (
    dashboards,
    evaluation,
    explanations,
    ingestion,
    preparation,
    profiling,
    scoring,
    training,
)
from stayscope.streaming import extracts, requests, scores

_BATCH_MODULES = (
    ingestion,
    profiling,
    dashboards,
    preparation,
    training,
    evaluation,
    scoring,
    explanations,
)
_STREAMING_MODULES = (extracts, requests, scores)

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = discover_jobs(*_BATCH_MODULES, *_STREAMING_MODULES)
