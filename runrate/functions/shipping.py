"""Serialization of the Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that call them.

    Executors then do not need this package installed. The functions may depend only on their own
    module, the standard library and PySpark's dependencies.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
