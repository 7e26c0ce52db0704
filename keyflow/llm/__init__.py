"""Corpus preparation for language-model training: dedup, filters, sharding, packing, extraction.

Each module holds one operator as a DataFrame transformation; ``queries``
applies them to the tables of a data folder.  Nothing outside this
subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's functions with them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
