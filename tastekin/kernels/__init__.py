"""NumPy kernels that run inside Spark tasks on bounded groups, after joins and shuffles.

This package is pickled by value, so executors do not need the library installed.
Its functions must therefore not call anything from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
