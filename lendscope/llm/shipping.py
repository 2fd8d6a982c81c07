"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition. Python workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


class _PickleByValueWrapper:
    """Serialize a value with ``cloudpickle`` so that its class definition is included.

    Broadcasts use plain ``pickle``, which would serialize the class by reference only.
    """

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
