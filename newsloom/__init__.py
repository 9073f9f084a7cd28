"""Spark jobs that collect, clean, explore and model news articles from several feeds."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
