"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Like ``tastekin.kernels``, it is pickled by
value for the executors, so functions that run inside tasks may use only these two packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
