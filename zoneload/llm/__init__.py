"""Text corpus preparation for language model training: filtering, deduplication, formatting and mixing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. ``queries`` applies each
operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
