"""Prepare a text corpus for training language models: score, clean, deduplicate, mix, shuffle and pack it.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. ``queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
