"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, its general
function and the job that applies it to the whole ``documents`` table.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks travel with the job, so executors
# need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
