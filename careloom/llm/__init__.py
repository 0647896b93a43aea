"""Prepare text corpora for language model training. Nothing else in the library depends on this package."""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
