"""Operators that turn crawled documents into training data for language models.

All of them take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as empty. Texts of any length are processed without truncation.
- A document is identified by the composite key of id and text. Rows that match on both get the same
  result; a null id is treated like any other id.
- Extra columns are ignored or passed through. A result column overwrites an input column of the
  same name.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
