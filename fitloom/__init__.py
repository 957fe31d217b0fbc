"""Exact sampling, linear models and k-means for Spark DataFrames.

The library expects the following table schemas. Column names are fixed, and extra columns are allowed:

* examples: ``target double, features array<double>``
* blocks: ``targets array<double>, features array<array<double>>``
* models: ``model_id bigint, weights array<double>``
* points: ``features array<double>``
* centers: ``cluster_id bigint, center array<double>``
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
