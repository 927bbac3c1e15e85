"""Operators for preparing language-model training corpora.

Each module holds one operator: a general function on DataFrames, and a job
that applies it to the tables of a folder. Code that runs inside Python tasks
is sent along with the job, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
