"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, it returns one row per input row with result columns appended. All
operators handle edge cases the same way:

* Every row is a separate document, even if its ``doc_id`` is null or the row is an exact duplicate.
* Null text is treated as an empty string, and long text is never truncated.
* Unused columns pass through unchanged. An input column with the same name as a result column is
  overwritten.
* Empty input produces an empty result with the usual schema.

``queries`` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
