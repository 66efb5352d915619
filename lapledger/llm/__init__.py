"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Document operators take a DataFrame with an
integer ``doc_id`` column and a ``text`` column, and follow these conventions:

- Null text is treated as empty, and empty input produces empty output.
- Documents are ordered by ``doc_id``, nulls last, with ties broken by a hash of the text.
- Rows with the same ID and text are treated as one document. Unless an operator documents otherwise,
  each duplicate row receives that document's result.
- Other columns pass through regardless of name, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
