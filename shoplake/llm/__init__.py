"""Operators that prepare a text corpus for training language models.

All operators follow these conventions, and each documents its own edge cases:

- A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Both are nullable, and
  duplicate ids and rows are allowed. Each row is one document, null text is treated as empty, and
  null ids sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Columns added by an operator overwrite input columns of the
  same name.
- Text offsets are zero-based and measured in code points. End offsets are exclusive.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
