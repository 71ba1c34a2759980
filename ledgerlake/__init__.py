"""A Spark data warehouse for company financials: statements, ratios, prices and a screener."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle NumPy kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
