"""Flood-risk analytics as Spark jobs: prepare, audit, train, serve, monitor and plan."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few numeric helpers that run in Python workers by value,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
