"""Operators that prepare text corpora for training language models.

Scoring (domain fit, toxicity, quality, language), deduplication (exact and
near), benchmark decontamination, personal-data surrogates, URL list filters
and tokenisation.  Every operator takes DataFrames and column names, works on
whole texts, and returns a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors by value, so only the driver needs the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
