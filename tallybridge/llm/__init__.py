"""Corpus preparation for language model training: filtering, deduplication and packing.

Operators take DataFrames with ``doc_id`` and ``text``. Scoring and reporting operators return
``doc_id`` plus their own columns; filtering and rewriting operators preserve the input columns.
Extra input columns may have any name. ``queries`` binds each operator to the input tables.
"""

import sys

from pyspark import cloudpickle

from tallybridge import errors

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
