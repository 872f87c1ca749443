"""Property ad valuation on Spark, from raw result pages to ranked buying opportunities."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
