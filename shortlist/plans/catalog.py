"""Registry of the plans that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shortlist.plans import (
    applicants,
    categories,
    evaluation,
    experiments,
    exploration,
    features,
    loading,
    saved_models,
    splits,
    submissions,
    training,
)

_MODULES = (
    loading,
    exploration,
    applicants,
    features,
    categories,
    splits,
    training,
    experiments,
    saved_models,
    evaluation,
    submissions,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' public functions whose first parameters are ``(spark, data_dir)``."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
