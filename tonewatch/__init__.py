"""Score the sentiment of forum posts, tweets and other short messages with Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
