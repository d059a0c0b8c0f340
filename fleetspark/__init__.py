"""Fleet telemetry analytics on Spark.

Incremental ingestion of landed sensor and inspection files, data-quality
rules, threshold anomaly detection, hourly silver and per-device gold
tables, dashboard and alert queries, time-series features, a defect
classifier, and batch retrieval over support tickets, all expressed with
DataFrames, Spark SQL, Structured Streaming and ``pyspark.ml``.
"""

import sys

__all__ = ["session"]

# Python code of this package that runs inside Spark tasks (pandas UDFs,
# grouped maps) is shipped by value, so executors need no installed copy.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, ValueError):
    pass
