"""Job registry. A job is a public function in a job module whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wardsight.plans import (
    audits,
    case_studies,
    evaluation,
    explanation,
    exploration,
    extraction,
    monitoring,
    preparation,
    refresh,
    sampling,
    selection,
    study,
    susceptibility,
    training,
)
from wardsight.streaming import jobs as streams


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    study,
    audits,
    extraction,
    refresh,
    exploration,
    preparation,
    sampling,
    training,
    susceptibility,
    evaluation,
    monitoring,
    selection,
    explanation,
    case_studies,
    streams,
)
