"""wayfarer: ingestion and analytics of hotel search and booking events on Spark.

Events travel as bare Avro datums on partitioned topics; the package decodes
them in batch or with Structured Streaming, archives them as Parquet, shapes
them for a search index, and reports on them. Every operator is a function on
DataFrames, so the same code serves tables and streams.
"""

from pyspark import cloudpickle as _cloudpickle
import sys as _sys

# Functions of this package run inside Spark tasks (the Arrow codec, the
# stateful stream operators). Pickling them by value lets executors run them
# without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
