"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from smogcast.plans import (
    chains,
    explaining,
    forecasting,
    frames,
    ingest,
    publish,
    quality,
    streams,
    training,
)

_MODULES = [
    ingest,
    publish,
    quality,
    frames,
    training,
    forecasting,
    explaining,
    chains,
    streams,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "data_dir", "workspace"]
}
