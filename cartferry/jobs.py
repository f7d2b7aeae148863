"""Job registry: every public function that takes a SparkSession and a source directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartferry.models import predictions
from cartferry.plans import (
    audits,
    cleansing,
    customers,
    finance,
    gift_cards,
    identity,
    migration,
    orders,
    products,
    profiling,
    push,
    reconciliation,
    recovery,
    replies,
    snapshots,
    updates,
)
from cartferry.streaming import replies as reply_streams
from cartferry.streaming import trading

Job = Callable[..., DataFrame]

JOB_MODULES = (
    migration,
    customers,
    products,
    gift_cards,
    orders,
    push,
    updates,
    reconciliation,
    recovery,
    replies,
    cleansing,
    audits,
    finance,
    identity,
    profiling,
    snapshots,
    reply_streams,
    trading,
    predictions,
)


def parameters(job: Job) -> list[str]:
    """Return the job's parameter names, in order."""
    return list(inspect.signature(job).parameters)


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


JOBS: dict[str, Job] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and parameters(member)[:2] == ["spark", "source_dir"]
}
