"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as empty, and texts are never truncated.
- Results have one row per input row, so empty input gives empty output. Rows with the same id and text
  count as one document and get the same result. Rows that share only an id are processed separately.
- Where order matters, null ids sort last.
- Extra columns never affect an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
