"""Text preprocessing for LLM training: deduplication, filtering, scoring and formatting.

Document operators accept any DataFrame with ``doc_id`` and ``text`` columns and return one row
per document. They handle edge cases consistently:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null ``doc_id`` are dropped because they cannot be referenced.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
