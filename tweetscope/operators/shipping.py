"""Making Python functions that run inside tasks independent of the installed package.

Functions handed to ``mapInPandas`` or ``applyInPandas*`` are pickled by value
(code and referenced globals), so executors need only PySpark, pandas and
numpy, not this package on their path.
"""

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
