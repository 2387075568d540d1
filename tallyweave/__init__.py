"""Leaderboards, streaming aggregations, social graphs and set similarity on PySpark."""

import sys

from pyspark import cloudpickle

from tallyweave.session import build_session
from tallyweave.sinks.tables import read_output

__all__ = ["build_session", "read_output"]
__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
