"""Company-registry and annual-accounts analytics on Spark.

``functions``  column expressions
``operators``  DataFrame-to-DataFrame transformations
``models``     estimators trained with Spark ML
``sources``    readers, stored tables and scratch space
``plans``      batch jobs that read and update a lake
``streaming``  Structured Streaming jobs that keep lake tables up to date
``queries``    predefined reports over a directory of input tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the package by value so that tasks ship with their code and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
