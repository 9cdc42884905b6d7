"""Spark jobs for a lake of currency quotes: ingest, daily metrics, chart series and analysis."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are shipped with the job and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
