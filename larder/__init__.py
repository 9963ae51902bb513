"""Larder: a Spark pipeline for product-recall records, from raw JSON batches to summary tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few executor-side functions by value, so executors do not need Larder installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
