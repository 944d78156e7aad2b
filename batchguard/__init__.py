"""Detect anomalous batches in tables and streams by comparing their profiles with past batches."""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value,
# so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
