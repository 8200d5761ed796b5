"""Text corpus preparation for language model training: deduplication, filtering, tokenization and sharding.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
