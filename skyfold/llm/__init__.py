"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Nothing else in the library
imports this package. Functions that run in Spark's Python workers travel with
their tasks, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
