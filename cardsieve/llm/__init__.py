"""Text corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

The text operators take a DataFrame with ``doc_id`` (integer) and ``text`` columns. They read other columns only
when explicitly configured to, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
