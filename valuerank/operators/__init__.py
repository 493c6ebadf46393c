"""Skew-resistant DataFrame operators that are independent of model and pricing logic."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
