"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they return one row per input row, including duplicates, with their output
columns added. An output column replaces any input column of the same name; no other name
collisions are possible.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
