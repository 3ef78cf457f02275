"""Named reports, each a function of ``(spark, data_dir)`` over the raw tables in ``data_dir``.

A report that wraps a job runs it in a new directory under ``spark.checkpoint.dir`` and returns
the job's output. ``sql/`` contains the equivalent SQL queries used by the tests.
"""

from tillstream.plans import (
    activity,
    dashboard,
    gold,
    insights,
    quality,
    sales,
    streams,
)
from tillstream.plans.catalog import REPORTS

__all__ = [
    "REPORTS",
    "activity",
    "dashboard",
    "gold",
    "insights",
    "quality",
    "sales",
    "streams",
]
