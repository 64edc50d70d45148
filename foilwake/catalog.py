"""The named queries: every function that takes a session and a capture folder and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foilwake.plans.archive import queries as archive
from foilwake.plans.dashboards import queries as dashboards
from foilwake.plans.logs import queries as logs
from foilwake.plans.models import queries as models
from foilwake.plans.monitoring import queries as monitoring
from foilwake.plans.quality import queries as quality
from foilwake.plans.racing import queries as racing
from foilwake.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        streaming,
        logs,
        dashboards,
        monitoring,
        quality,
        archive,
        racing,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
