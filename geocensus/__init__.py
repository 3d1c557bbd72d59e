"""Join census reports to administrative boundaries with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with them
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
