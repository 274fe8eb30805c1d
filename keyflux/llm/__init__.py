"""Operators for preparing text corpora that language models are trained on.

Python functions of this package are pickled by value, so that executors can
run them from a source checkout in which the package is not installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
