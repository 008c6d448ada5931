"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a string
``text``, and handles edge cases as follows:

* Null text is treated as an empty string. Texts are never truncated.
* When the smallest id is preferred, null ids sort last. Rows with the same id, including null, count
  as one document when compared with other documents; each row still gets its own result.
* Other columns pass through unchanged, except that an output column overwrites one of the same name.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
