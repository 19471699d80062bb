"""Text corpus preprocessing for language model training: filtering, deduplication, redaction, encoding and packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

* null text is treated as an empty string, and input text is never truncated;
* every input row produces one output row, including duplicates and null ids, and empty input produces empty output;
* other columns are never read, so their names cannot collide; filters and rewrites pass them through unchanged.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
