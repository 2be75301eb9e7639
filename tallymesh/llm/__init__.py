"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. An operator that adds columns
overwrites existing columns of the same name and leaves the others unchanged. Empty input produces
empty output. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so they ship with the tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
