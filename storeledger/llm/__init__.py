"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames (its general interface) and the
thin query over a data folder that applies it to a whole table.

The Python functions of this subpackage travel to the executors inside the
job itself, so executors need no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
