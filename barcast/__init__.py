"""Spark jobs for daily market data: raw price files to features, volume models and predictions."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
