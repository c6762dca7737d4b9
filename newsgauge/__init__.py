"""News-event analytics on Spark: feed ingestion, country indices, forecasts and alerts."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its helpers without having it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
