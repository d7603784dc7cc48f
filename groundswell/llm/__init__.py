"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with `doc_id` and `text` columns, plus any others. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
