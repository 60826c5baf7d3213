"""Built-in plans: functions of ``(spark, data_dir)`` that run a job or report on a data directory.

A plan binds operators and jobs to the tables in ``sources.tables``. Plans that persist output
write to a new workspace directory and return the data read back from it. Plans that can be
expressed in SQL have a ``.sql`` file of the same name in their package; see ``plain_sql``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans import (
    communities,
    dashboard,
    ingest,
    keywords,
    log,
    models,
    scoring,
    search,
    store,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    ingest,
    log,
    scoring,
    store,
    dashboard,
    search,
    keywords,
    communities,
    models,
)


def all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
