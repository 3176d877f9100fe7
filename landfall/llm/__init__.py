"""Operators that turn an ingested text corpus into training data for a language model.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated, regardless of length;
* each row is a separate document, even if its `doc_id` is null or duplicated;
* an empty corpus produces an empty result with the usual schema;
* other columns do not affect the result, and an output column replaces any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
