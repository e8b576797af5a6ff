"""Starloom: rating analytics and movie recommendations on Apache Spark.

The layers build on each other in this order:

``functions``  column expressions
``sources``    file, table and temporary storage I/O
``operators``  DataFrame transformations
``jobs``       batch jobs that read and write tables
``streaming``  streaming jobs
``plans``      named queries over a dataset folder
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few functions that run in Python workers are serialized with the task.
# Executors then need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
