"""tableprep: batch and streaming data preparation on Spark DataFrames.

Loads delimited text into schema-checked tables while setting malformed lines
aside, masks phone numbers in Parquet datasets, and audits the landing bucket
from its object notifications. Every operator is a plain function from
Column to Column or DataFrame to DataFrame on the public PySpark API.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package travel to the Python workers by value, so the
# package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
