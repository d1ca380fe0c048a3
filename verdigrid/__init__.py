"""Satellite imagery analytics on Spark: tile catalogs, vegetation summaries and map tiles."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors need numpy and pyarrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
