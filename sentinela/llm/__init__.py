"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` runs them
with production parameters over the tables of a data folder. Functions that
run inside tasks are shipped with the task, so executors need the libraries
(numpy, pyarrow, pandas) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
