"""Retail customer analytics on Spark: from raw invoice lines to audited customer segments."""

import sys

from pyspark import cloudpickle

from tillmark.errors import AcceptanceError, InputError
from tillmark.session import build_session

__all__ = ["AcceptanceError", "InputError", "build_session"]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
