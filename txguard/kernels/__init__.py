"""Array kernels that run inside Spark tasks. They depend only on NumPy and PyArrow."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
