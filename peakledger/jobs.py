"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from peakledger.plans import (
    baselines,
    dashboard,
    devices,
    dispatch,
    enrollment,
    exports,
    insights,
    links,
    payments,
    quality,
    refresh,
)
from peakledger.streaming import streams, upserts

REPORT_MODULES = (links, baselines, payments, dispatch, enrollment, devices, quality)
JOB_MODULES = (refresh, *REPORT_MODULES, dashboard, exports, insights, streams, upserts)


def _is_job(member: object) -> bool:
    """Check whether the member is a public function that requires only ``(spark, inputs)`` and returns a DataFrame."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "inputs"] and signature.return_annotation is DataFrame


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}
