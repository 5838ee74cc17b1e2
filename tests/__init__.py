import sys

from pyspark import cloudpickle

# Helper classes defined in test modules travel to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
