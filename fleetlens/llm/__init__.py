"""Operators that turn a table of documents into training data for language models.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. All operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- ``doc_id`` may be null or duplicated. Each row is a separate document, and identical rows get identical results.
- Other columns are ignored, regardless of their names. Operators that return documents pass them through.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the task helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
