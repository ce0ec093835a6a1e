"""Training-data operators: sharding, mixing, deduplication, filtering, search and formatting.

Functions that run in Python workers travel to the executors with their code,
so a cluster needs numpy and pyarrow there, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
