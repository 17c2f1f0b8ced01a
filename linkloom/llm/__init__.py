"""Prepare a corpus for training language models: filter, deduplicate, decontaminate, mix and shard.

The operators take a table of documents with ``doc_id`` and ``text``, and handle edge cases consistently:

- Null text is treated as empty, and text is never truncated.
- Rows with the same id are duplicates of one document, and each gets that document's result.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles null ids. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
