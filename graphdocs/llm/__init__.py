"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and sharding.

Each operator takes a DataFrame and adds columns to it. Existing columns with the same names are
overwritten, and all others pass through unchanged. Unless documented otherwise, null text is treated
as an empty string, duplicate rows are kept and get identical results, and empty input gives empty output.

Code that runs in Python workers is pickled by value and shipped with its tasks, so executors need
only the third-party packages that it imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
