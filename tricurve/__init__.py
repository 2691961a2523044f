"""Time-series alignment and three-way similarity search on Spark.

The operators share a few schemas. Dated *observations* are ``(key, day, value)``, step-indexed *series* are
``(key, step, value)``, *vectors* are ``(key, vec)`` and scored *triples* are ``(target, key1, key2, score)``.
"""

import sys

from pyspark import cloudpickle

from tricurve.calendars import Calendar
from tricurve.operators.vectors import searchable_vectors
from tricurve.search.triples import search_triples

__all__ = [
    "Calendar",
    "search_triples",
    "searchable_vectors",
]

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
