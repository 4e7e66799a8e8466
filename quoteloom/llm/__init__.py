"""Operators that turn a raw text corpus into training data: scoring, filtering, deduplication, mixing and packing.

A *document* is a row with a ``doc_id`` and a ``text``. The following conventions apply to every operator;
operator-specific behavior is described in each docstring.

- Null text is treated as empty, and text is never truncated, regardless of length.
- ``with_...`` functions return each input row once, with the results added as columns. A result column replaces an
  input column of the same name; all other columns pass through unchanged.
- ``drop_...`` functions return a subset of the input rows, with exactly the input's columns.
- Empty input produces an empty result with the usual schema.
- Results are independent of partitioning and task retries.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the few functions that tasks call, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
