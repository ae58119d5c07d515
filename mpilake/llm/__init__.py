"""Preparation of text corpora for training language models: filters, deduplication, mixing, packing, archives.

Operators take and return DataFrames; ``queries`` applies each of them to a folder of tables. Python code that
runs inside tasks is shipped to the workers by value, so executors need no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
