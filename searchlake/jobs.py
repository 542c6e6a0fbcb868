"""Registry of the jobs that run on a folder of input tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from searchlake.analytics import queries as analytics
from searchlake.ingest import queries as ingest
from searchlake.learning import queries as learning
from searchlake.quality import queries as quality
from searchlake.report import queries as report
from searchlake.streaming import queries as streaming
from searchlake.translation import queries as translation

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (ingest, quality, report, translation, analytics, learning, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
