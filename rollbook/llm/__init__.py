"""Operators that turn web pages and documents into training data for language models.

Document tables have an integer ``doc_id`` and a ``text`` column; page tables have ``page_id``, ``url`` and ``html``.
All columns are nullable and duplicate rows are allowed. Operators pass extra columns through, and output columns
overwrite existing columns of the same name. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only its third-party dependencies, not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
