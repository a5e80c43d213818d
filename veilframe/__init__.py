"""De-identify personal records with Spark, store them in Parquet tables and report on them."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Spark tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
