"""Training-data preparation over web-scale text tables: archives, filters, deduplication, mixing, sharding.

Functions of this package that run on executors are sent there by value, so the workers
need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
