"""Antimicrobial-resistance analytics on Spark: cohort extraction, preprocessing, modelling and explainability."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
