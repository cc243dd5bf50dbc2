"""A cricket results warehouse and its win-probability models, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so that executors
# do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
