"""Film catalogue analytics on Spark: ingestion, title search, recommendations, models and clustering."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.1"

# Serialize the few NumPy kernels with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
