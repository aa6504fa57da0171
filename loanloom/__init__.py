"""Loan delinquency analytics on Apache Spark.

Joins five loan book extracts into a feature table, trains a random forest to predict severe
payment delay, and reports on the data and the model. See ``README.md`` for an overview.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
