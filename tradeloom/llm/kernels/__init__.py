"""Array kernels that run inside Spark tasks on bounded-size Arrow batches.

These modules are pickled by value with the tasks, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
