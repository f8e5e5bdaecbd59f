"""Spark jobs for a lending library: its members, catalogue, loans, fines and repayments."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few Python functions used in tasks are serialised with them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
