"""pmforge: preventive-maintenance planning analytics on Spark.

The package turns the tables of a maintenance management system (schedules,
locations, job plans, labour lines, sequence rules, work orders, labour
bookings and stored forecasts) into planning reports: a dated occurrence
forecast with crews and hours, a workshop look-ahead, a schedule register
with yearly rates, and the operators, audits, roll-ups and streaming jobs
around them. Every job is a function from DataFrames to a DataFrame built
from Spark's own expressions, so Catalyst plans it and Spark runs it at scale.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in Python workers carry their code with them, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
