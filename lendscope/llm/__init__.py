"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
an operator specifies otherwise, *words* are delimited by ASCII whitespace. When an operator passes
its input columns through, an output column overwrites any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
