"""Film rental analytics on Spark: ingestion, statistics, neural network training and inference."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize package code into task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
