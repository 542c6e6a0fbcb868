"""Spark pipelines that turn malformed CSV exports of site-search logs into a deduplicated, translated report."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
