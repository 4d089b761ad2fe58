"""Operators that turn raw documents, web pages and chat logs into training data for language models.

Operators take and return DataFrames. Document tables have an integer ``doc_id`` and a ``text`` column. When an
operator adds columns, it overwrites input columns with the same names and passes the rest through.
Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
