"""Prepare text corpora for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
process texts of any length without truncation and return an empty result for empty input. Each
documents how it handles nulls, ties, duplicate rows and extra columns. ``queries`` binds them to a
data directory.
"""

from pyspark import cloudpickle

import tallyworks

# Pickle the library's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tallyworks)
